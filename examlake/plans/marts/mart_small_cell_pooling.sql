WITH by_cell AS (
    SELECT *, count(*) OVER (PARTITION BY sg_uf_prova, co_municipio_prova, tp_faixa_etaria, tp_sexo)
              >= 10 AS in_cell
    FROM gold
),
by_city AS (
    SELECT *, in_cell OR count(*) OVER (PARTITION BY in_cell, sg_uf_prova, co_municipio_prova) >= 10
              AS in_city
    FROM by_cell
),
by_state AS (
    SELECT *, in_city OR count(*) OVER (PARTITION BY in_city, sg_uf_prova) >= 10 AS in_state
    FROM by_city
)
SELECT CASE WHEN in_cell THEN 'cell' WHEN in_city THEN 'city' WHEN in_state THEN 'state'
            ELSE 'nation' END AS pool_level,
       if(in_state, sg_uf_prova, NULL) AS sg_uf_prova,
       if(in_city, co_municipio_prova, NULL) AS co_municipio_prova,
       if(in_cell, tp_faixa_etaria, NULL) AS tp_faixa_etaria,
       if(in_cell, tp_sexo, NULL) AS tp_sexo,
       count(*) AS total
FROM by_state
GROUP BY ALL
