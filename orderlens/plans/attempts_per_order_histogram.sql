SELECT tentativas, count(*) AS pedidos
FROM (SELECT id_pedido, count(*) AS tentativas FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY id_pedido)
GROUP BY tentativas
