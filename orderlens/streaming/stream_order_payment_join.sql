SELECT o.ID_PEDIDO AS id_pedido, o.UF AS estado, p.forma_pagamento,
       CAST(o.VALOR_UNITARIO AS DOUBLE) * CAST(o.QUANTIDADE AS DOUBLE) AS valor_total,
       o.DATA_CRIACAO AS data_pedido
FROM pedidos o
JOIN (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt
      FROM pagamentos) p
  ON o.ID_PEDIDO = p.id_pedido
WHERE NOT p.status AND NOT p.avaliacao_fraude.fraude AND p.pt IS NOT NULL
  AND o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND p.pt >= o.DATA_CRIACAO - INTERVAL 1 DAY AND p.pt <= o.DATA_CRIACAO + INTERVAL 30 DAY
