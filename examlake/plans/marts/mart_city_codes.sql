SELECT year AS nu_ano, tp_faixa_etaria AS faixa_etaria, tp_sexo, tp_st_conclusao, tp_escola,
       co_municipio_prova, sg_uf_prova, count(*) AS count
FROM gold
GROUP BY ALL
