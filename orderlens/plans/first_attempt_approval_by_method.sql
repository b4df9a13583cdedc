WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos WHERE id_pedido IS NOT NULL), ti AS (SELECT * FROM t WHERE pt IS NOT NULL),
f AS (SELECT id_pedido, min(pt) AS mt FROM ti GROUP BY id_pedido),
firsts AS (SELECT ti.id_pedido, any_value(ti.forma_pagamento) AS forma_pagamento, any_value(ti.status) AS status, count(*) AS k
           FROM ti JOIN f ON ti.id_pedido = f.id_pedido AND ti.pt = f.mt GROUP BY ti.id_pedido)
SELECT forma_pagamento, count(*) AS pedidos, count(*) FILTER (WHERE status) AS aprovadas,
       (count(*) FILTER (WHERE status)) / count(*) AS taxa
FROM firsts WHERE k = 1 GROUP BY forma_pagamento
