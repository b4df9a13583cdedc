-- Rebuilds both views of every month from the delivered rows.
WITH meses AS (
  SELECT DISTINCT date_trunc('month', DATA_CRIACAO AT TIME ZONE 'UTC')::DATE AS mes FROM pedidos WHERE DATA_CRIACAO IS NOT NULL
),
visoes AS (
  SELECT mes, 'fechamento' AS visao, (mes + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS ate FROM meses
  UNION ALL SELECT mes, 'atual', 'infinity'::TIMESTAMPTZ FROM meses
),
linhas AS (
  SELECT DISTINCT v.mes, v.visao, v.ate, p.* FROM visoes v JOIN pedidos p ON p.recebido_em < v.ate WHERE p.ID_PEDIDO IS NOT NULL
),
ultimas AS (
  SELECT *, count(*) OVER (PARTITION BY mes, visao, ID_PEDIDO) AS empate FROM (
    SELECT *, rank() OVER (PARTITION BY mes, visao, ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS posicao FROM linhas
  ) WHERE posicao = 1
),
recusas AS (
  SELECT id_pedido, min(recebido_em) AS visto FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude GROUP BY id_pedido
),
afetados AS (
  SELECT u.mes, u.visao, u.ID_PEDIDO, u.VALOR_UNITARIO * u.QUANTIDADE AS valor
  FROM ultimas u JOIN recusas r ON u.ID_PEDIDO = r.id_pedido AND r.visto < u.ate
  WHERE u.empate = 1 AND date_trunc('month', u.DATA_CRIACAO AT TIME ZONE 'UTC')::DATE = u.mes
),
f AS (SELECT * FROM afetados WHERE visao = 'fechamento'),
a AS (SELECT * FROM afetados WHERE visao = 'atual')
SELECT coalesce(f.mes, a.mes) AS mes,
       count(f.ID_PEDIDO) AS pedidos_fechamento, coalesce(sum(f.valor), 0) AS valor_fechamento,
       count(a.ID_PEDIDO) AS pedidos_atual, coalesce(sum(a.valor), 0) AS valor_atual,
       count(*) FILTER (f.ID_PEDIDO IS NULL) AS entraram, count(*) FILTER (a.ID_PEDIDO IS NULL) AS sairam
FROM f FULL JOIN a ON f.mes = a.mes AND f.ID_PEDIDO = a.ID_PEDIDO
GROUP BY 1
