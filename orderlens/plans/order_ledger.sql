WITH o AS (
  SELECT DISTINCT nullif(upper(trim(ID_PEDIDO)), '') AS id, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, nullif(upper(trim(UF)), '') AS uf, ID_CLIENTE, arquivo, recebido_em
  FROM pedidos
),
r AS (SELECT *, rank() OVER (PARTITION BY id ORDER BY recebido_em DESC, arquivo DESC) AS rk FROM o WHERE id IS NOT NULL),
u AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM r WHERE rk = 1),
p AS (
  SELECT DISTINCT nullif(upper(trim(id_pedido)), '') AS id, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude FROM pagamentos
),
f AS (
  SELECT id, count(*) AS tentativas, count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS recusas,
         count(*) FILTER (status) AS aprovacoes, sum(valor_pagamento) FILTER (status) AS valor
  FROM p GROUP BY id
)
SELECT u.id AS id_pedido,
       CASE WHEN uf IN ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO') THEN uf END AS estado,
       ID_CLIENTE AS id_cliente, DATA_CRIACAO AS data_pedido, VALOR_UNITARIO * QUANTIDADE AS valor_total,
       coalesce(tentativas, 0) AS tentativas, coalesce(recusas, 0) AS recusas_legitimas, coalesce(aprovacoes, 0) AS aprovacoes, coalesce(valor, 0) AS valor_aprovado
FROM u LEFT JOIN f ON u.id = f.id
WHERE u.n = 1
