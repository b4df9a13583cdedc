WITH d AS (
  SELECT DISTINCT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude,
         CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch(try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S'))::BIGINT END AS t
  FROM pagamentos
),
r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk
  FROM (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL)
),
c AS (SELECT ID_PEDIDO AS pedido, min(ID_CLIENTE) AS cliente FROM r WHERE rk = 1 GROUP BY ID_PEDIDO HAVING count(*) = 1),
a AS (SELECT d.*, c.cliente FROM d LEFT JOIN c ON d.id_pedido = c.pedido WHERE d.id_pedido IS NOT NULL AND t IS NOT NULL)
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude,
       count(*) OVER pedido AS tentativas,
       count(*) FILTER (WHERE NOT status) OVER pedido AS recusas,
       (t - max(t) OVER pedido) / 3600.0 AS horas_desde_ultima,
       CASE WHEN cliente IS NOT NULL THEN count(*) OVER do_cliente END AS cliente_tentativas_30d,
       CASE WHEN cliente IS NOT NULL THEN count(*) FILTER (WHERE NOT status) OVER do_cliente END AS cliente_recusas_30d,
       avg(status::INT) OVER metodo AS metodo_aprovacao_24h
FROM a
WINDOW pedido AS (PARTITION BY id_pedido ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       do_cliente AS (PARTITION BY cliente ORDER BY t RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING),
       metodo AS (PARTITION BY forma_pagamento ORDER BY t RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
