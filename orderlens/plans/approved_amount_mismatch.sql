WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d
),
top AS (SELECT * FROM r WHERE rk = 1),
single AS (SELECT ID_PEDIDO FROM top GROUP BY ID_PEDIDO HAVING count(*) = 1),
cur AS (SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, arquivo, recebido_em
FROM top WHERE ID_PEDIDO IN (SELECT ID_PEDIDO FROM single)),
a AS (SELECT id_pedido, coalesce(sum(valor_pagamento), 0.0) AS aprovado FROM pagamentos WHERE status GROUP BY id_pedido),
j AS (SELECT cur.ID_PEDIDO, CAST(VALOR_UNITARIO AS DOUBLE) * CAST(QUANTIDADE AS DOUBLE) AS valor_total, a.aprovado
      FROM cur JOIN a ON cur.ID_PEDIDO = a.id_pedido)
SELECT ID_PEDIDO, valor_total, aprovado, aprovado - valor_total AS diferenca FROM j
WHERE valor_total IS NOT NULL AND abs(aprovado - valor_total) > 0.01
