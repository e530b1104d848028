WITH days AS (
    SELECT *,
           coalesce(tp_presenca_ch = '1' AND tp_presenca_lc = '1', false) AS day_one,
           coalesce(tp_presenca_cn = '1' AND tp_presenca_mt = '1', false) AS day_two
    FROM records
)
SELECT file_year, co_municipio_prova, count(*) AS registered,
       count(*) FILTER (day_one AND day_two) AS both_days,
       count(*) FILTER (day_one AND NOT day_two) AS first_only,
       count(*) FILTER (NOT day_one AND day_two) AS second_only,
       count(*) FILTER (NOT day_one AND NOT day_two) AS neither_day,
       count(*) FILTER ('2' IN (tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt))
           AS expelled,
       first_only / nullif(both_days + first_only, 0) AS dropout_rate
FROM days
GROUP BY 1, 2
