SELECT file_year, sg_uf_prova AS uf_prova, subject, count(*) AS score_count,
       quantile_cont(score, 0.1) AS p10, quantile_cont(score, 0.25) AS p25,
       quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75,
       quantile_cont(score, 0.9) AS p90
FROM scores
GROUP BY ALL
