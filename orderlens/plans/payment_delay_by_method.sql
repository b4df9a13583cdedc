WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM d
),
top AS (SELECT * FROM r WHERE rk = 1),
single AS (SELECT ID_PEDIDO FROM top GROUP BY ID_PEDIDO HAVING count(*) = 1),
cur AS (SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, arquivo, recebido_em
FROM top WHERE ID_PEDIDO IN (SELECT ID_PEDIDO FROM single)), t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos),
p AS (SELECT t.forma_pagamento, CAST(epoch(t.pt) - epoch(cur.DATA_CRIACAO) AS BIGINT) AS atraso
      FROM t JOIN cur ON cur.ID_PEDIDO = t.id_pedido WHERE t.pt IS NOT NULL AND cur.DATA_CRIACAO IS NOT NULL),
ranked AS (SELECT forma_pagamento, atraso, row_number() OVER (PARTITION BY forma_pagamento ORDER BY atraso) AS rn,
             count(*) OVER (PARTITION BY forma_pagamento) AS n FROM p)
SELECT forma_pagamento, count(*) AS pares, avg(atraso) AS media,
       CAST(max(atraso) FILTER (WHERE rn = ceil(n / 2.0)) AS DOUBLE) AS mediana
FROM ranked GROUP BY forma_pagamento
