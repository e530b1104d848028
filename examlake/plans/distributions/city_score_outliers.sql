WITH judged AS (
    SELECT nu_inscricao, co_municipio_prova, subject, score,
           quantile_disc(score, 0.25) OVER city AS q1, quantile_disc(score, 0.75) OVER city AS q3
    FROM scores
    WHERE file_year = 2022 AND co_municipio_prova IS NOT NULL
    WINDOW city AS (PARTITION BY co_municipio_prova, subject)
    QUALIFY count(*) OVER city >= 30
)
SELECT *,
       CASE WHEN round(score - (q1 - 3 * (q3 - q1)), 10) < 0 THEN 'low'
            WHEN round(score - (q3 + 3 * (q3 - q1)), 10) > 0 THEN 'high' END AS side
FROM judged
WHERE side IS NOT NULL
