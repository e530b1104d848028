SELECT sg_uf_prova AS uf_prova,
       CAST(row_number() OVER (PARTITION BY sg_uf_prova ORDER BY max(total) DESC, nu_inscricao)
            AS INTEGER) AS place,
       nu_inscricao AS inscricao, CAST(max(total) AS DOUBLE) AS total_score
FROM complete
WHERE file_year = 2022
GROUP BY sg_uf_prova, nu_inscricao
QUALIFY place <= 100
