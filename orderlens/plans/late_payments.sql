WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS pt FROM pagamentos)
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude, arquivo, recebido_em,
       pt AS processado_em, (epoch_us(recebido_em) - epoch_us(pt)) / 3.6e9 AS atraso_horas
FROM t WHERE pt IS NOT NULL AND (epoch_us(recebido_em) - epoch_us(pt)) / 3.6e9 > 24
