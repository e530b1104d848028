SELECT field_name, code, code_label, count(*) AS candidates,
       avg(overall) AS mean_score, stddev_samp(overall) AS stddev_score
FROM (
    SELECT * FROM complete
    UNPIVOT INCLUDE NULLS (code FOR field_name IN (q002, q006, q025, tp_cor_raca))
)
LEFT JOIN code_labels USING (field_name, code)
WHERE file_year = 2022
GROUP BY ALL
