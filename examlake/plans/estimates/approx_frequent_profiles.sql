SELECT co_municipio_prova, tp_faixa_etaria, tp_sexo, tp_st_conclusao, tp_escola,
       count(*) AS estimated_count
FROM gold
GROUP BY ALL
HAVING estimated_count > 0.002 * (SELECT count(*) FROM gold)
