WITH shares AS (
    SELECT DISTINCT file_year, subject, score,
           cume_dist() OVER (PARTITION BY file_year, subject ORDER BY score) AS share
    FROM scores
)
SELECT later.subject, later.score AS score_2022, later.share AS cumulative_share,
       earlier.score AS score_2021
FROM (SELECT * FROM shares WHERE file_year = 2022) AS later
ASOF LEFT JOIN (SELECT * FROM shares WHERE file_year = 2021) AS earlier
    ON later.subject = earlier.subject AND later.share <= earlier.share
