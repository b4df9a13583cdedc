SELECT * FROM (
  SELECT id_pedido, count(*) FILTER (WHERE NOT status AND NOT avaliacao_fraude.fraude) AS recusas_legitimas,
         count(*) FILTER (WHERE status) AS aprovacoes, count(*) AS tentativas
  FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY id_pedido)
WHERE recusas_legitimas > 0 AND aprovacoes > 0
