WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
tied AS (SELECT ID_PEDIDO FROM d GROUP BY ID_PEDIDO, recebido_em, arquivo HAVING count(*) > 1),
v AS (
  SELECT ID_PEDIDO, arquivo, recebido_em, CAST(row_number() OVER w AS INTEGER) AS versao,
         lag(CAST(PRODUTO AS VARCHAR)) OVER w AS a_PRODUTO, CAST(PRODUTO AS VARCHAR) AS d_PRODUTO,
         lag(CAST(VALOR_UNITARIO AS VARCHAR)) OVER w AS a_VALOR_UNITARIO, CAST(VALOR_UNITARIO AS VARCHAR) AS d_VALOR_UNITARIO,
         lag(CAST(QUANTIDADE AS VARCHAR)) OVER w AS a_QUANTIDADE, CAST(QUANTIDADE AS VARCHAR) AS d_QUANTIDADE,
         lag(strftime(DATA_CRIACAO AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) OVER w AS a_DATA_CRIACAO, strftime(DATA_CRIACAO AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS d_DATA_CRIACAO,
         lag(CAST(UF AS VARCHAR)) OVER w AS a_UF, CAST(UF AS VARCHAR) AS d_UF,
         lag(CAST(ID_CLIENTE AS VARCHAR)) OVER w AS a_ID_CLIENTE, CAST(ID_CLIENTE AS VARCHAR) AS d_ID_CLIENTE
  FROM d WHERE ID_PEDIDO NOT IN (SELECT ID_PEDIDO FROM tied)
  WINDOW w AS (PARTITION BY ID_PEDIDO ORDER BY recebido_em, arquivo)
)
SELECT ID_PEDIDO, versao, 'PRODUTO' AS coluna, a_PRODUTO AS antes, d_PRODUTO AS depois, arquivo, recebido_em FROM v WHERE versao > 1 AND a_PRODUTO IS DISTINCT FROM d_PRODUTO
UNION ALL
SELECT ID_PEDIDO, versao, 'VALOR_UNITARIO' AS coluna, a_VALOR_UNITARIO AS antes, d_VALOR_UNITARIO AS depois, arquivo, recebido_em FROM v WHERE versao > 1 AND a_VALOR_UNITARIO IS DISTINCT FROM d_VALOR_UNITARIO
UNION ALL
SELECT ID_PEDIDO, versao, 'QUANTIDADE' AS coluna, a_QUANTIDADE AS antes, d_QUANTIDADE AS depois, arquivo, recebido_em FROM v WHERE versao > 1 AND a_QUANTIDADE IS DISTINCT FROM d_QUANTIDADE
UNION ALL
SELECT ID_PEDIDO, versao, 'DATA_CRIACAO' AS coluna, a_DATA_CRIACAO AS antes, d_DATA_CRIACAO AS depois, arquivo, recebido_em FROM v WHERE versao > 1 AND a_DATA_CRIACAO IS DISTINCT FROM d_DATA_CRIACAO
UNION ALL
SELECT ID_PEDIDO, versao, 'UF' AS coluna, a_UF AS antes, d_UF AS depois, arquivo, recebido_em FROM v WHERE versao > 1 AND a_UF IS DISTINCT FROM d_UF
UNION ALL
SELECT ID_PEDIDO, versao, 'ID_CLIENTE' AS coluna, a_ID_CLIENTE AS antes, d_ID_CLIENTE AS depois, arquivo, recebido_em FROM v WHERE versao > 1 AND a_ID_CLIENTE IS DISTINCT FROM d_ID_CLIENTE
