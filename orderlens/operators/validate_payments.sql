SELECT *, coalesce(id_pedido IS NOT NULL AND status IS NOT NULL AND avaliacao_fraude IS NOT NULL
                   AND avaliacao_fraude.fraude IS NOT NULL
                   AND regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) AS valido
FROM pagamentos
