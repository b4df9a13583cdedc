WITH o AS (
  SELECT DISTINCT nullif(upper(trim(ID_PEDIDO)), '') AS id, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, nullif(upper(trim(UF)), '') AS uf, ID_CLIENTE, arquivo, recebido_em
  FROM pedidos
),
r AS (SELECT *, rank() OVER (PARTITION BY id ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM o WHERE id IS NOT NULL),
u AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM r WHERE rk = 1),
p AS (
  SELECT DISTINCT nullif(upper(trim(id_pedido)), '') AS id, forma_pagamento, valor_pagamento, data_processamento, avaliacao_fraude FROM pagamentos WHERE status
),
abertos AS (
  SELECT id, VALOR_UNITARIO * QUANTIDADE AS total, DATA_CRIACAO AS criado
  FROM u WHERE n = 1 AND id NOT IN (SELECT id FROM p WHERE id IS NOT NULL)
),
t AS (
  SELECT *, row_number() OVER () AS k,
         CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC' AS em
  FROM p WHERE valor_pagamento > 0 AND (id IS NULL OR id NOT IN (SELECT id FROM o WHERE id IS NOT NULL))
),
pares AS (
  SELECT k, a.id FROM t JOIN abertos a ON abs(a.total - t.valor_pagamento) < 0.005 AND t.em BETWEEN a.criado AND a.criado + INTERVAL 72 HOUR
),
c AS (SELECT k, count(*) AS n, min(id) AS id FROM pares GROUP BY k),
unicos AS (SELECT id FROM pares GROUP BY id HAVING count(*) = 1)
SELECT t.id AS id_pedido, forma_pagamento, valor_pagamento, data_processamento, coalesce(c.n, 0) AS candidatos,
       CASE WHEN c.n = 1 AND c.id IN (SELECT id FROM unicos) THEN c.id END AS pedido_sugerido
FROM t LEFT JOIN c ON t.k = c.k
WHERE t.em IS NOT NULL
