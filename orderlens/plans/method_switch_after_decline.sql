WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos WHERE id_pedido IS NOT NULL), ti AS (SELECT * FROM t WHERE pt IS NOT NULL),
tied AS (SELECT DISTINCT id_pedido FROM ti GROUP BY id_pedido, pt HAVING count(*) > 1),
s AS (SELECT id_pedido, forma_pagamento, status, lag(forma_pagamento) OVER w AS de, lag(status) OVER w AS de_status,
             row_number() OVER w AS rn
      FROM ti WHERE id_pedido NOT IN (SELECT id_pedido FROM tied)
      WINDOW w AS (PARTITION BY id_pedido ORDER BY pt))
SELECT de, forma_pagamento AS para, count(*) AS transicoes, count(*) FILTER (WHERE status) AS aprovadas
FROM s WHERE rn > 1 AND de_status = false GROUP BY de, forma_pagamento
