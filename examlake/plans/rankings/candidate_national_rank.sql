SELECT nu_inscricao AS inscricao, co_municipio_prova, CAST(total AS DOUBLE) AS total_score,
       rank() OVER (ORDER BY total DESC) AS national_rank,
       rank() OVER (PARTITION BY co_municipio_prova ORDER BY total DESC) AS city_rank,
       100 * count(*) OVER (ORDER BY total) / count(*) OVER () AS percentile
FROM complete
WHERE file_year = 2022
