SELECT forma_pagamento, count(*) AS tentativas, count(*) FILTER (WHERE NOT status) AS recusadas,
       count(*) FILTER (WHERE status) AS aprovadas, count(*) - count(status) AS sem_status,
       CASE WHEN count(status) > 0 THEN (count(*) FILTER (WHERE NOT status)) / count(status) END AS taxa_recusa
FROM pagamentos GROUP BY forma_pagamento
