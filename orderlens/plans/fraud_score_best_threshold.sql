WITH l AS (SELECT avaliacao_fraude.score AS s, avaliacao_fraude.fraude AS y FROM pagamentos
           WHERE avaliacao_fraude.fraude IS NOT NULL AND avaliacao_fraude.score IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE y) AS P, count(*) FILTER (WHERE NOT y) AS N FROM l),
h AS (SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM l GROUP BY s),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM h),
m AS (SELECT s, tp, fp, tot.P - tp AS fn, 2.0 * tp / (2.0 * tp + fp + (tot.P - tp)) AS f1 FROM c, tot)
SELECT s AS limiar, f1, tp / (tp + fp) AS precisao, tp / (tp + fn) AS revocacao,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn
FROM m ORDER BY f1 DESC, s ASC LIMIT 1
