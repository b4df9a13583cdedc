SELECT forma_pagamento, count(avaliacao_fraude.fraude) AS avaliadas,
       count(*) FILTER (WHERE avaliacao_fraude.fraude) AS fraudes,
       CASE WHEN count(avaliacao_fraude.fraude) > 0 THEN (count(*) FILTER (WHERE avaliacao_fraude.fraude)) / count(avaliacao_fraude.fraude) END AS taxa_fraude,
       avg(avaliacao_fraude.score) AS score_medio
FROM pagamentos GROUP BY forma_pagamento
