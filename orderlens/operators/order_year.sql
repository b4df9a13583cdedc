SELECT ID_PEDIDO, DATA_CRIACAO, CAST(year(DATA_CRIACAO AT TIME ZONE 'UTC') AS INTEGER) AS ano FROM pedidos
