SELECT *, CAST(VALOR_UNITARIO AS DOUBLE) * CAST(QUANTIDADE AS DOUBLE) AS valor_total FROM pedidos
