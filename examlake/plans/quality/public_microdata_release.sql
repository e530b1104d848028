WITH banded AS (
    SELECT *, [CAST(least(greatest(floor(score / 100), 0), 9) * 100 + 0 * score AS INTEGER)
               FOR score IN [cn, ch, lc, mt, redacao, (cn + ch + lc + mt + redacao) / 5]] AS bands
    FROM scored WHERE file_year = 2022
), by_city AS (
    SELECT *, count(*) OVER (PARTITION BY sg_uf_prova, co_municipio_prova, tp_faixa_etaria,
                                          tp_sexo, tp_cor_raca, bands) >= 10 AS city
    FROM banded
), by_subjects AS (
    SELECT *, city OR count(*) OVER (PARTITION BY city, sg_uf_prova, tp_sexo, bands) >= 10 AS subjects
    FROM by_city
), by_state AS (
    SELECT *, subjects OR count(*) OVER (PARTITION BY subjects, sg_uf_prova, tp_sexo, bands[6]) >= 10
              AS state
    FROM by_subjects
), by_nation AS (
    SELECT *, state OR count(*) OVER (PARTITION BY state, bands[6]) >= 10 AS nation FROM by_state
)
SELECT CASE WHEN city THEN 'city' WHEN subjects THEN 'subjects' WHEN state THEN 'state'
            WHEN nation THEN 'nation' ELSE 'none' END AS detail_level,
       if(state, sg_uf_prova, NULL) AS sg_uf_prova,
       if(city, co_municipio_prova, NULL) AS co_municipio_prova,
       if(city, tp_faixa_etaria, NULL) AS tp_faixa_etaria,
       if(state, tp_sexo, NULL) AS tp_sexo,
       if(city, tp_cor_raca, NULL) AS tp_cor_raca,
       if(subjects, bands[1], NULL) AS band_cn, if(subjects, bands[2], NULL) AS band_ch,
       if(subjects, bands[3], NULL) AS band_lc, if(subjects, bands[4], NULL) AS band_mt,
       if(subjects, bands[5], NULL) AS band_redacao, if(nation, bands[6], NULL) AS band_overall
FROM by_nation
