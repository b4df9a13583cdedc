WITH t AS (
  SELECT id_pedido, status, avaliacao_fraude.fraude AS fraude,
         CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC' AS em
  FROM pagamentos WHERE id_pedido IS NOT NULL
),
g AS (SELECT id_pedido, min(em) FILTER (NOT status AND NOT fraude) AS recusa, min(em) FILTER (status) AS aprovado_em FROM t GROUP BY id_pedido),
d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d),
u AS (SELECT *, count(*) OVER (PARTITION BY ID_PEDIDO) AS n FROM r WHERE rk = 1)
SELECT g.id_pedido, u.ID_CLIENTE, u.VALOR_UNITARIO * u.QUANTIDADE AS valor_total, g.recusa, g.aprovado_em
FROM g JOIN u ON u.ID_PEDIDO = g.id_pedido AND u.n = 1 AND u.ID_CLIENTE IS NOT NULL
WHERE g.recusa + INTERVAL 24 HOUR <= (SELECT max(recebido_em) FROM pagamentos)
  AND (g.aprovado_em IS NULL OR g.aprovado_em > g.recusa + INTERVAL 24 HOUR)
