WITH means AS (
    SELECT subject, score,
           avg(score) OVER (PARTITION BY subject) AS nation,
           avg(score) OVER (PARTITION BY subject, sg_uf_prova) AS state,
           avg(score) OVER (PARTITION BY subject, sg_uf_prova, co_municipio_prova) AS city,
           avg(score) OVER (PARTITION BY subject, sg_uf_prova, co_municipio_prova, co_escola) AS school
    FROM scores
    WHERE file_year = 2022 AND co_escola IS NOT NULL
),
squares AS (
    SELECT subject, count(*) AS score_count,
           if(min(score) < max(score), sum((score - nation) ^ 2), NULL) AS total,
           sum((state - nation) ^ 2) AS state_share, sum((city - state) ^ 2) AS city_share,
           sum((school - city) ^ 2) AS school_share, sum((score - school) ^ 2) AS within_share
    FROM means
    GROUP BY subject
)
SELECT subject, score_count, COLUMNS('_share$') / total FROM squares
