WITH fates AS (
    SELECT file_year, sg_uf_prova AS uf_prova,
           CASE WHEN nu_nota_redacao IS NULL THEN 1
                WHEN nu_inscricao IS NULL THEN 2
                WHEN nu_nota_cn || nu_nota_ch || nu_nota_lc || nu_nota_mt IS NULL THEN 3
                WHEN cn + ch + lc + mt + redacao IS NULL THEN 4
                ELSE 5 END AS fate
    FROM scored
)
SELECT file_year, uf_prova, count(*) AS bronze_rows,
       count(*) FILTER (fate = 1) AS no_essay,
       count(*) FILTER (fate = 2) AS no_id,
       count(*) FILTER (fate = 3) AS score_absent,
       count(*) FILTER (fate = 4) AS score_malformed,
       count(*) FILTER (fate = 5) AS complete_rows
FROM fates
GROUP BY ALL
