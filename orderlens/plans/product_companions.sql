WITH r AS (
  SELECT *, rank() OVER (PARTITION BY ID_PEDIDO ORDER BY recebido_em DESC, arquivo DESC) AS rk
  FROM (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL)
),
u AS (SELECT *, count(*) OVER (PARTITION BY ID_PEDIDO) AS n FROM r WHERE rk = 1),
b AS (SELECT DISTINCT ID_CLIENTE AS c, upper(trim(PRODUTO, ' ')) AS p FROM u WHERE n = 1 AND ID_CLIENTE IS NOT NULL AND trim(PRODUTO, ' ') <> ''),
k AS (SELECT p, count(*) AS n FROM b GROUP BY p),
m AS (SELECT x.p, y.p AS q, count(*) AS comuns FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p GROUP BY x.p, y.p),
s AS (SELECT m.*, comuns / (a.n + z.n - comuns) AS semelhanca FROM m JOIN k a ON a.p = m.p JOIN k z ON z.p = m.q)
SELECT p AS produto, q AS companheiro, row_number() OVER (PARTITION BY p ORDER BY semelhanca DESC, q) AS posicao, comuns, semelhanca
FROM s
QUALIFY posicao <= 5
