WITH cells AS (
    SELECT sg_uf_prova AS uf_prova,
           count(*) FILTER (file_year = 2021) AS old_rows,
           count(*) FILTER (file_year = 2022) AS new_rows,
           coalesce(avg(overall) FILTER (file_year = 2021), avg(overall)) AS old_mean,
           coalesce(avg(overall) FILTER (file_year = 2022), avg(overall)) AS new_mean
    FROM complete
    GROUP BY sg_uf_prova, q006
),
shares AS (
    SELECT *, old_rows / sum(old_rows) OVER state AS old_share,
              new_rows / sum(new_rows) OVER state AS new_share
    FROM cells
    WINDOW state AS (PARTITION BY uf_prova)
)
SELECT uf_prova,
       sum(new_share * new_mean - old_share * old_mean) AS mean_change,
       sum((old_share + new_share) / 2 * (new_mean - old_mean)) AS score_effect,
       sum((old_mean + new_mean) / 2 * (new_share - old_share)) AS mix_effect
FROM shares
GROUP BY 1
HAVING sum(old_rows) > 0 AND sum(new_rows) > 0
