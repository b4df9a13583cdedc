SELECT o.ID_PEDIDO, o.PRODUTO, o.VALOR_UNITARIO, o.QUANTIDADE, o.DATA_CRIACAO, o.UF, o.ID_CLIENTE,
       p.id_pedido, p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento, p.avaliacao_fraude
FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
