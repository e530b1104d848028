SELECT year AS nu_ano, tp_faixa_etaria AS faixa_etaria, tp_sexo, tp_st_conclusao, tp_escola,
       co_municipio_prova, sg_uf_prova,
       count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
FROM (
    SELECT *, false AS is_after FROM gold
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM corrected_gold
)
GROUP BY ALL
HAVING count_before <> count_after
