WITH points AS (
    SELECT co_prova_mt, sheet_no, co_posicao, CAST(is_right AS INTEGER) AS point
    FROM responses JOIN sheets USING (sheet_no)
),
of_sheets AS (
    SELECT co_prova_mt, count(*) AS sheets, avg(total) AS mean_right, var_pop(total) AS variance
    FROM (SELECT co_prova_mt, sum(point) AS total FROM points GROUP BY co_prova_mt, sheet_no)
    GROUP BY 1
),
of_questions AS (
    SELECT co_prova_mt, count(*) AS questions, sum(own) AS own_variances
    FROM (SELECT co_prova_mt, var_pop(point) AS own FROM points GROUP BY co_prova_mt, co_posicao)
    GROUP BY 1
)
SELECT co_prova_mt, sheets, questions, mean_right,
       questions / nullif(questions - 1, 0) * (1 - own_variances / nullif(variance, 0)) AS reliability
FROM of_sheets JOIN of_questions USING (co_prova_mt)
