SELECT o.ID_PEDIDO AS id_pedido, o.UF AS estado, p.forma_pagamento,
       CAST(o.VALOR_UNITARIO AS DOUBLE) * CAST(o.QUANTIDADE AS DOUBLE) AS valor_total,
       o.DATA_CRIACAO AS data_pedido
FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
