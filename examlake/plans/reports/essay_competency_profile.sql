WITH essays AS (
    SELECT *, tp_status_redacao = '1' AND comp1 + comp2 + comp3 + comp4 + comp5 IS NOT NULL AS marked
    FROM gold
    WHERE redacao IS NOT NULL
),
profile AS (
    SELECT sg_uf_prova AS uf_prova, count(*) AS essays,
           count(*) FILTER (redacao = 0) AS zero_essays,
           count(*) FILTER (redacao = 1000) AS full_marks,
           count(*) FILTER (marked) AS marked_essays,
           avg(COLUMNS('^comp[1-5]$')) FILTER (marked) AS "mean_\0"
    FROM essays
    GROUP BY 1
),
listed AS (
    SELECT *, [round(mean, 10) FOR mean IN list_value(*COLUMNS('^mean_comp'))] AS means FROM profile
)
SELECT * EXCLUDE means,
       if(marked_essays > 0, list_position(means, list_min(means)), NULL) AS weakest_comp
FROM listed
