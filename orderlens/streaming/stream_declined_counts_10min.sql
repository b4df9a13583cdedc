WITH t AS (SELECT *, (CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC') AS ev FROM pagamentos),
d AS (SELECT recebido_em, max(ev) AS dmax FROM t GROUP BY recebido_em),
w AS (SELECT recebido_em,
             max(dmax) OVER (ORDER BY recebido_em ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS wm
      FROM d),
k AS (SELECT t.*, w.wm, to_timestamp(floor(epoch(ev) / 600) * 600) AS ws FROM t JOIN w USING (recebido_em) WHERE ev IS NOT NULL)
SELECT ws AS janela_inicio, forma_pagamento, count(*) AS tentativas, count(*) FILTER (WHERE NOT status) AS recusadas
FROM k WHERE wm IS NULL OR ws + INTERVAL 10 MINUTE > wm GROUP BY 1, 2
