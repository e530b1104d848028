SELECT year, sg_uf_prova, co_municipio_prova, count(*) AS row_count
FROM gold
GROUP BY ALL
