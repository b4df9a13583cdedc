WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d
),
top AS (SELECT * FROM r WHERE rk = 1),
single AS (SELECT ID_PEDIDO FROM top GROUP BY ID_PEDIDO HAVING count(*) = 1),
cur AS (SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, arquivo, recebido_em
FROM top WHERE ID_PEDIDO IN (SELECT ID_PEDIDO FROM single)),
dl AS (SELECT DISTINCT id_pedido FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude AND id_pedido IS NOT NULL)
SELECT ID_PEDIDO, ID_CLIENTE, DATA_CRIACAO,
       CAST(row_number() OVER w AS INTEGER) AS numero,
       ID_PEDIDO IN (SELECT id_pedido FROM dl) AS recusa_legitima,
       CAST(floor((epoch(DATA_CRIACAO) - epoch(lag(DATA_CRIACAO) OVER w)) / 86400) AS INTEGER) AS dias_desde_anterior
FROM cur WHERE ID_CLIENTE IS NOT NULL AND DATA_CRIACAO IS NOT NULL
WINDOW w AS (PARTITION BY ID_CLIENTE ORDER BY DATA_CRIACAO, ID_PEDIDO)
