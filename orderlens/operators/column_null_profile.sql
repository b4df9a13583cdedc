SELECT 'pedidos' AS tabela, c.coluna, n.linhas, c.nulos FROM (
  SELECT count(*) AS linhas FROM pedidos) n,
  (SELECT unnest(['ID_PEDIDO','PRODUTO','VALOR_UNITARIO','QUANTIDADE','DATA_CRIACAO','UF','ID_CLIENTE','arquivo','recebido_em']) AS coluna,
          unnest([count(*) - count(ID_PEDIDO), count(*) - count(PRODUTO), count(*) - count(VALOR_UNITARIO),
                  count(*) - count(QUANTIDADE), count(*) - count(DATA_CRIACAO), count(*) - count(UF),
                  count(*) - count(ID_CLIENTE), count(*) - count(arquivo), count(*) - count(recebido_em)]) AS nulos
   FROM pedidos) c
UNION ALL
SELECT 'pagamentos', c.coluna, n.linhas, c.nulos FROM (
  SELECT count(*) AS linhas FROM pagamentos) n,
  (SELECT unnest(['id_pedido','forma_pagamento','valor_pagamento','status','data_processamento','avaliacao_fraude',
                  'avaliacao_fraude.fraude','avaliacao_fraude.score','arquivo','recebido_em']) AS coluna,
          unnest([count(*) - count(id_pedido), count(*) - count(forma_pagamento), count(*) - count(valor_pagamento),
                  count(*) - count(status), count(*) - count(data_processamento), count(*) - count(avaliacao_fraude),
                  count(*) - count(avaliacao_fraude.fraude), count(*) - count(avaliacao_fraude.score),
                  count(*) - count(arquivo), count(*) - count(recebido_em)]) AS nulos
   FROM pagamentos) c
