WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') END AT TIME ZONE 'UTC' AS pt
  FROM pagamentos
)
SELECT arquivo, max(recebido_em) AS recebido_em, count(*) AS linhas, count(*) - count(pt) AS nao_lidos,
       min(pt) AS primeiro, max(pt) AS ultimo,
       (epoch_us(max(recebido_em)) - epoch_us(min(pt))) / 3.6e9 AS atraso_horas
FROM t GROUP BY arquivo
