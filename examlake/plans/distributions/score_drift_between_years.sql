WITH frequencies AS (
    SELECT sg_uf_prova AS uf_prova, subject, score,
           count(*) FILTER (file_year = 2021) AS old, count(*) FILTER (file_year = 2022) AS new
    FROM scores GROUP BY ALL
),
running AS (
    SELECT uf_prova, subject,
           CAST(sum(old) OVER whole AS BIGINT) AS count_2021,
           CAST(sum(new) OVER whole AS BIGINT) AS count_2022,
           sum(old) OVER (whole ORDER BY score) AS through_2021,
           sum(new) OVER (whole ORDER BY score) AS through_2022
    FROM frequencies
    WINDOW whole AS (PARTITION BY uf_prova, subject)
)
SELECT uf_prova, subject, count_2021, count_2022,
       max(abs(through_2021 / count_2021 - through_2022 / count_2022)) AS max_gap
FROM running
WHERE count_2021 > 0 AND count_2022 > 0
GROUP BY ALL
