SELECT sg_uf_prova AS uf_prova, subject,
       count(*) FILTER (tp_escola = '2') AS public_count,
       count(*) FILTER (tp_escola = '3') AS private_count,
       avg(score) FILTER (tp_escola = '2') AS public_mean,
       avg(score) FILTER (tp_escola = '3') AS private_mean,
       private_mean - public_mean AS gap,
       sqrt(var_samp(score) FILTER (tp_escola = '2') / public_count
            + var_samp(score) FILTER (tp_escola = '3') / private_count) AS gap_error
FROM complete UNPIVOT (score FOR subject IN (cn, ch, lc, mt, redacao))
WHERE file_year = 2022 AND tp_escola IN ('2', '3')
GROUP BY 1, 2
