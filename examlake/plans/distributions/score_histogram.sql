SELECT file_year, subject, CAST(floor(score / 20) * 20 AS BIGINT) AS band_start,
       count(*) AS score_count,
       sum(count(*)) OVER (PARTITION BY file_year, subject ORDER BY band_start DESC)
           / sum(count(*)) OVER (PARTITION BY file_year, subject) AS share_reaching
FROM scores
GROUP BY 1, 2, 3
