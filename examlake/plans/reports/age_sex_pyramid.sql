WITH people AS (
    SELECT sg_uf_prova, tp_sexo,
           TRY_CAST(regexp_extract(tp_faixa_etaria, '^ *([0-9]+) *$', 1) AS INTEGER) AS band
    FROM gold
    WHERE band BETWEEN 1 AND 20
),
grid AS (
    SELECT uf_prova, CAST(unnest(range(1, 21)) AS INTEGER) AS age_band
    FROM (SELECT DISTINCT sg_uf_prova AS uf_prova FROM people)
)
SELECT uf_prova, age_band,
       count(band) FILTER (tp_sexo = 'F') AS female,
       count(band) FILTER (tp_sexo = 'M') AS male,
       count(band) FILTER (coalesce(tp_sexo, '') NOT IN ('F', 'M')) AS unknown_sex,
       sum(count(band)) OVER (PARTITION BY uf_prova ORDER BY age_band)
           / sum(count(band)) OVER (PARTITION BY uf_prova) AS cumulative_share
FROM grid LEFT JOIN people ON uf_prova IS NOT DISTINCT FROM sg_uf_prova AND age_band = band
GROUP BY uf_prova, age_band
