WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos)
SELECT CAST(pt AT TIME ZONE 'UTC' AS DATE) AS dia, forma_pagamento,
       count(*) FILTER (WHERE status) AS aprovadas, count(*) FILTER (WHERE NOT status) AS recusadas,
       sum(valor_pagamento) FILTER (WHERE status) AS valor_aprovado
FROM t WHERE pt IS NOT NULL GROUP BY 1, 2
