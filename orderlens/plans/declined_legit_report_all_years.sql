SELECT CAST(year(o.DATA_CRIACAO AT TIME ZONE 'UTC') AS INTEGER) AS ano, count(*) AS linhas,
       count(DISTINCT o.ID_PEDIDO) AS pedidos,
       sum(CAST(o.VALOR_UNITARIO AS DOUBLE) * CAST(o.QUANTIDADE AS DOUBLE)) AS valor
FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
WHERE NOT p.status AND NOT p.avaliacao_fraude.fraude AND o.DATA_CRIACAO IS NOT NULL
GROUP BY 1
