WITH t AS (
  SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END) AS pt
  FROM pagamentos
)
SELECT CAST(date_trunc('month', pt) AS DATE) AS mes, forma_pagamento, count(*) AS estornos,
       sum(valor_pagamento) AS valor, count(DISTINCT id_pedido) AS pedidos
FROM t WHERE pt IS NOT NULL AND valor_pagamento < 0
GROUP BY 1, 2
