SELECT id_pedido, data_processamento,
       CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC' AS processado_em
FROM pagamentos
