WITH f AS (
  SELECT arquivo, max(recebido_em) AS recebido_em, count(*) AS linhas,
         count(*) - count(ID_PEDIDO) AS sem_id, count(*) - count(DATA_CRIACAO) AS sem_data,
         min(DATA_CRIACAO) AS primeiro
  FROM pedidos GROUP BY arquivo
), d AS (
  SELECT arquivo, count(*) AS distintas FROM (SELECT DISTINCT * FROM pedidos) GROUP BY arquivo
)
SELECT f.arquivo, f.recebido_em, f.linhas, f.sem_id, f.sem_data, f.linhas - d.distintas AS repetidas,
       (epoch_us(f.recebido_em) - epoch_us(f.primeiro)) / 3.6e9 AS atraso_max_horas
FROM f JOIN d USING (arquivo)
