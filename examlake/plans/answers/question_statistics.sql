WITH counted AS (
    SELECT *, CAST(is_right AS INTEGER) AS point,
           sum(point) OVER (PARTITION BY sheet_no) - point AS other_points
    FROM responses
)
SELECT co_item, count(*) AS responses, avg(point) AS right_share,
       count(*) FILTER (mark = 'A') AS chose_a,
       count(*) FILTER (mark = 'B') AS chose_b,
       count(*) FILTER (mark = 'C') AS chose_c,
       count(*) FILTER (mark = 'D') AS chose_d,
       count(*) FILTER (mark = 'E') AS chose_e,
       count(*) FILTER (mark NOT IN ('A', 'B', 'C', 'D', 'E')) AS chose_other,
       if(min(point) < max(point) AND min(other_points) < max(other_points),
          corr(point, other_points), NULL) AS discrimination
FROM counted
GROUP BY co_item
