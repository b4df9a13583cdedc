WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos)
SELECT id_pedido, count(*) AS tentativas, count(*) FILTER (WHERE status) AS aprovadas,
       count(*) FILTER (WHERE NOT status) AS recusadas, min(pt) AS primeira, max(pt) AS ultima,
       coalesce(bool_or(status), false) AS aprovado
FROM t WHERE id_pedido IS NOT NULL GROUP BY id_pedido
