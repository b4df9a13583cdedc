SELECT arquivo, 'pedidos' AS feed, count(*) AS linhas FROM pedidos_texto
WHERE regexp_full_match(arquivo, 'entrada/pedidos/[^/]*\.csv\.gz') GROUP BY arquivo
UNION ALL
SELECT arquivo, 'pagamentos' AS feed, count(*) AS linhas FROM pagamentos_texto
WHERE regexp_full_match(arquivo, 'entrada/pagamentos/[^/]*\.json\.gz') GROUP BY arquivo
