WITH crowds AS (
    SELECT file_year, sg_uf_prova AS uf_prova,
           count(*) OVER (PARTITION BY file_year, sg_uf_prova, co_municipio_prova, co_escola,
                                       tp_faixa_etaria, tp_sexo, tp_cor_raca) AS alike
    FROM records
)
SELECT file_year, uf_prova, count(*) AS records,
       count(*) FILTER (alike = 1) AS unique_records,
       count(*) FILTER (alike < 10) AS exposed_records,
       avg(1 / alike) AS guess_rate
FROM crowds
GROUP BY 1, 2
