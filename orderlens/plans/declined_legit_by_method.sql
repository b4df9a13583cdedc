WITH r AS (
  SELECT o.ID_PEDIDO AS id_pedido, o.UF AS estado, p.forma_pagamento,
         CAST(o.VALOR_UNITARIO AS DOUBLE) * CAST(o.QUANTIDADE AS DOUBLE) AS valor_total,
         o.DATA_CRIACAO AS data_pedido, o.PRODUTO, o.ID_CLIENTE
  FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
  WHERE NOT p.status AND NOT p.avaliacao_fraude.fraude
    AND o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT forma_pagamento, count(*) AS linhas, count(DISTINCT id_pedido) AS pedidos, sum(valor_total) AS valor FROM r GROUP BY forma_pagamento
