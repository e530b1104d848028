SELECT sg_uf_prova AS uf_prova, subject,
       count(*) FILTER (file_year = 2021) AS candidates_2021,
       count(*) FILTER (file_year = 2022) AS candidates_2022,
       avg(score) FILTER (file_year = 2021) AS mean_2021,
       avg(score) FILTER (file_year = 2022) AS mean_2022,
       mean_2022 - mean_2021 AS mean_change
FROM complete UNPIVOT (score FOR subject IN (cn, ch, lc, mt, redacao))
GROUP BY 1, 2
