WITH marked AS (
    SELECT sheet_no, nu_inscricao, co_prova_mt, mt AS score,
           CAST(count(*) FILTER (is_right) AS INTEGER) AS right_count
    FROM sheets LEFT JOIN responses USING (sheet_no)
    WHERE mt IS NOT NULL GROUP BY ALL
), quartiles AS (
    SELECT co_prova_mt, right_count,
           list(score ORDER BY score)[(count(*) + 3) // 4] AS q1,
           list(score ORDER BY score)[(3 * count(*) + 3) // 4] AS q3
    FROM marked GROUP BY ALL HAVING count(*) >= 30
)
SELECT nu_inscricao, co_prova_mt, right_count, score, q1, q3,
       CASE WHEN round(q1 - 3 * (q3 - q1) - score, 9) > 0 THEN 'low'
            WHEN round(score - q3 - 3 * (q3 - q1), 9) > 0 THEN 'high' END AS side
FROM marked JOIN quartiles USING (co_prova_mt, right_count)
WHERE side IS NOT NULL
