SELECT year AS ano, tp_faixa_etaria AS faixa_etaria, tp_sexo AS sexo,
       tp_st_conclusao AS ano_conclusao,
       CASE tp_escola WHEN '1' THEN 'Não Respondeu' WHEN '2' THEN 'Pública' WHEN '3' THEN 'Privada'
                      ELSE tp_escola END AS tipo_escola,
       no_municipio_prova AS municipio_prova, sg_uf_prova AS uf_prova, count(*) AS total
FROM gold
GROUP BY ALL
