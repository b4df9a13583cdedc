WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos WHERE id_pedido IS NOT NULL), ti AS (SELECT * FROM t WHERE pt IS NOT NULL),
g AS (SELECT id_pedido, pt, CASE WHEN lag(pt) OVER w IS NULL OR epoch(pt) - epoch(lag(pt) OVER w) > 1800 THEN 1 ELSE 0 END AS novo,
             status
      FROM ti WINDOW w AS (PARTITION BY id_pedido ORDER BY pt)),
s AS (SELECT *, sum(novo) OVER (PARTITION BY id_pedido ORDER BY pt, novo DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sessao FROM g)
SELECT id_pedido, CAST(sessao AS INTEGER) AS sessao, min(pt) AS inicio, max(pt) AS fim, count(*) AS tentativas,
       coalesce(bool_or(status), false) AS aprovada
FROM s GROUP BY id_pedido, sessao
