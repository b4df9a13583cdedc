SELECT ID_PEDIDO, CAST(VALOR_UNITARIO AS DOUBLE) AS preco, CAST(QUANTIDADE AS DOUBLE) AS quantidade FROM pedidos
