SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude,
       arg_min(arquivo, (recebido_em, arquivo)) AS arquivo, min(recebido_em) AS recebido_em, count(*) AS copias
FROM pagamentos
GROUP BY id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude
