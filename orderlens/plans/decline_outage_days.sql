WITH p AS (
  SELECT DISTINCT id_pedido, replace(strip_accents(upper(trim(forma_pagamento))), ' ', '_') AS metodo, valor_pagamento, status, data_processamento, avaliacao_fraude
  FROM pagamentos
),
t AS (
  SELECT metodo, status,
         CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END::DATE AS dia
  FROM p WHERE status IS NOT NULL
),
d AS (SELECT dia, metodo, count(*) AS n, count(*) FILTER (NOT status) AS r FROM t WHERE dia IS NOT NULL GROUP BY dia, metodo),
b AS (
  SELECT d.dia, d.metodo, d.n, d.r, coalesce(sum(a.n), 0)::HUGEINT AS nb, coalesce(sum(a.r), 0)::HUGEINT AS rb
  FROM d LEFT JOIN d a ON a.metodo IS NOT DISTINCT FROM d.metodo AND a.dia BETWEEN d.dia - 28 AND d.dia - 1
  GROUP BY d.dia, d.metodo, d.n, d.r
)
SELECT dia, metodo, n AS tentativas, r AS recusas, nb::BIGINT AS tentativas_base, rb::BIGINT AS recusas_base,
       r * nb > n * rb AND (r * nb - n * rb) * (r * nb - n * rb) >= 9 * n * rb * (nb - rb) AS alerta
FROM b
