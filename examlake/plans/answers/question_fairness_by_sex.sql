WITH marked AS (
    SELECT co_item, tp_sexo, is_right, count_if(is_right) OVER (PARTITION BY sheet_no) AS total
    FROM responses JOIN sheets USING (sheet_no)
    WHERE tp_sexo IN ('F', 'M')
),
strata AS (
    SELECT co_item, CAST(count(*) AS DOUBLE) AS n,
           count(*) FILTER (tp_sexo = 'F' AND is_right) AS a,
           count(*) FILTER (tp_sexo = 'F' AND NOT is_right) AS b,
           count(*) FILTER (tp_sexo = 'M' AND is_right) AS c,
           count(*) FILTER (tp_sexo = 'M' AND NOT is_right) AS d
    FROM marked
    GROUP BY co_item, total
)
SELECT co_item,
       CAST(sum(a + b) AS BIGINT) AS female_responses,
       CAST(sum(c + d) AS BIGINT) AS male_responses,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
       sum(a - (a + b) / n * (a + c))
           / nullif(sqrt(sum((a + b) / n * (c + d) / n * (a + c) * (b + d) / nullif(n - 1, 0))), 0)
           AS z_score
FROM strata
GROUP BY co_item
