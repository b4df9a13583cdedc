SELECT id_pedido, forma_pagamento, status, data_processamento, avaliacao_fraude.fraude AS fraude,
       avaliacao_fraude.score AS score,
       CASE WHEN NOT avaliacao_fraude.fraude AND avaliacao_fraude.score >= 0.8 THEN 'legitimo_score_alto'
            ELSE 'fraude_score_baixo' END AS tipo
FROM pagamentos
WHERE (NOT avaliacao_fraude.fraude AND avaliacao_fraude.score >= 0.8)
   OR (avaliacao_fraude.fraude AND avaliacao_fraude.score < 0.2)
