WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d
),
top AS (SELECT * FROM r WHERE rk = 1),
single AS (SELECT ID_PEDIDO FROM top GROUP BY ID_PEDIDO HAVING count(*) = 1),
cur AS (SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, arquivo, recebido_em
FROM top WHERE ID_PEDIDO IN (SELECT ID_PEDIDO FROM single)),
f AS (SELECT id_pedido, count(*) FILTER (WHERE status) AS ok, count(*) FILTER (WHERE NOT status AND NOT avaliacao_fraude.fraude) AS dl
      FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY id_pedido)
SELECT ID_CLIENTE, count(*) AS pedidos, sum(CAST(VALOR_UNITARIO AS DOUBLE) * CAST(QUANTIDADE AS DOUBLE)) AS valor,
       count(*) FILTER (WHERE coalesce(f.ok, 0) > 0) AS pagos, CAST(coalesce(sum(f.dl), 0) AS BIGINT) AS recusas_legitimas,
       min(DATA_CRIACAO) AS primeiro_pedido
FROM cur LEFT JOIN f ON cur.ID_PEDIDO = f.id_pedido WHERE ID_CLIENTE IS NOT NULL GROUP BY ID_CLIENTE
