WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d
),
top AS (SELECT * FROM r WHERE rk = 1),
single AS (SELECT ID_PEDIDO FROM top GROUP BY ID_PEDIDO HAVING count(*) = 1)
SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, arquivo, recebido_em
FROM top WHERE ID_PEDIDO IN (SELECT ID_PEDIDO FROM single)
