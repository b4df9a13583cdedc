WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d),
u AS (SELECT *, count(*) OVER (PARTITION BY ID_PEDIDO) AS n FROM r WHERE rk = 1),
o AS (
  SELECT ID_CLIENTE, ID_PEDIDO, DATA_CRIACAO, date_trunc('month', DATA_CRIACAO AT TIME ZONE 'UTC')::DATE AS m
  FROM u WHERE n = 1 AND ID_CLIENTE IS NOT NULL AND DATA_CRIACAO IS NOT NULL
),
primeiro AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY ID_CLIENTE ORDER BY DATA_CRIACAO, ID_PEDIDO) = 1),
c AS (
  SELECT ID_CLIENTE, m AS coorte,
         CASE WHEN ID_PEDIDO IN (SELECT id_pedido FROM pagamentos WHERE status AND id_pedido IS NOT NULL) THEN 'pago'
              WHEN ID_PEDIDO IN (SELECT id_pedido FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude AND id_pedido IS NOT NULL) THEN 'recusado'
              ELSE 'outro' END AS inicio
  FROM primeiro
),
t AS (SELECT coorte, inicio, count(*) AS total FROM c GROUP BY coorte, inicio),
a AS (
  SELECT coorte, inicio, date_diff('month', coorte, o.m)::INTEGER AS mes, count(DISTINCT ID_CLIENTE) AS clientes
  FROM c JOIN o USING (ID_CLIENTE) GROUP BY ALL
)
SELECT coorte, inicio, mes, clientes, total, clientes / total AS taxa FROM a JOIN t USING (coorte, inicio)
