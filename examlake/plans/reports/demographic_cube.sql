SELECT CAST(grouping(sg_uf_prova, tp_faixa_etaria, tp_sexo, tp_escola) AS INTEGER) AS rolled_up,
       sg_uf_prova, tp_faixa_etaria, tp_sexo, tp_escola,
       count(*) AS candidates, avg(redacao) AS media_redacao
FROM gold
GROUP BY CUBE (sg_uf_prova, tp_faixa_etaria, tp_sexo, tp_escola)
HAVING candidates > 0
