SELECT forma_pagamento, count(*) AS linhas,
       coalesce(forma_pagamento IN ('PIX', 'CARTAO_CREDITO', 'BOLETO', 'CARTAO_DEBITO'), false) AS canonico
FROM pagamentos GROUP BY forma_pagamento
