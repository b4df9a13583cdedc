WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos),
d AS (SELECT CAST(pt AT TIME ZONE 'UTC' AS DATE) AS dia, coalesce(sum(valor_pagamento), 0.0) AS valor_dia
      FROM t WHERE pt IS NOT NULL AND status GROUP BY 1)
SELECT dia, valor_dia, sum(valor_dia) OVER (ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acumulado FROM d
