SELECT * FROM pagamentos p WHERE id_pedido IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.ID_PEDIDO = p.id_pedido)
