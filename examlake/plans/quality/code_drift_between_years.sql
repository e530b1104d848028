WITH codes AS (
    SELECT column_name, code,
           count_if(file_year = 2021) AS old, count_if(file_year = 2022) AS new,
           sum(old) OVER whole_column AS old_rows, sum(new) OVER whole_column AS new_rows
    FROM records UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^(?:tp_|sg_|q0)')))
    GROUP BY column_name, code
    WINDOW whole_column AS (PARTITION BY column_name)
)
SELECT column_name,
       count(code) FILTER (old = 0) AS new_codes,
       count(code) FILTER (new = 0) AS vanished_codes,
       sum(abs(new / nullif(new_rows, 0) - old / nullif(old_rows, 0))) / 2 AS moved_share,
       first(code ORDER BY abs(new * old_rows - old * new_rows) DESC, code)
           FILTER (code IS NOT NULL AND old_rows > 0 AND new_rows > 0) AS most_moved_code
FROM codes GROUP BY column_name
