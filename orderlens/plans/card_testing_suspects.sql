WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos WHERE id_pedido IS NOT NULL), ti AS (SELECT * FROM t WHERE pt IS NOT NULL),
d AS (SELECT id_pedido, pt FROM ti WHERE NOT status),
c AS (SELECT id_pedido, pt, count(*) OVER (PARTITION BY id_pedido ORDER BY epoch(pt) RANGE BETWEEN CURRENT ROW AND 3600 FOLLOWING) AS n FROM d),
m AS (SELECT id_pedido, max(n) AS pico, count(*) AS recusas FROM c GROUP BY id_pedido)
SELECT m.id_pedido, m.pico, (SELECT min(pt) FROM c WHERE c.id_pedido = m.id_pedido AND c.n = m.pico) AS inicio, m.recusas
FROM m WHERE m.pico >= 5
