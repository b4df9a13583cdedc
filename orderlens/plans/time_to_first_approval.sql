WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos WHERE id_pedido IS NOT NULL), ti AS (SELECT * FROM t WHERE pt IS NOT NULL),
f AS (SELECT id_pedido, min(pt) AS primeira_tentativa, min(pt) FILTER (WHERE status) AS primeira_aprovacao
      FROM ti GROUP BY id_pedido HAVING count(*) FILTER (WHERE status) > 0)
SELECT f.id_pedido, primeira_tentativa, primeira_aprovacao,
       CAST(epoch(primeira_aprovacao) - epoch(primeira_tentativa) AS BIGINT) AS segundos,
       (SELECT count(*) FROM ti WHERE ti.id_pedido = f.id_pedido AND ti.pt < f.primeira_aprovacao) AS tentativas_antes
FROM f
