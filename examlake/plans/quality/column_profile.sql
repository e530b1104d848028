WITH table_columns AS (
    SELECT 2021 AS file_year, column_name FROM (DESCRIBE microdata_2021)
    UNION ALL
    SELECT 2022 AS file_year, column_name FROM (DESCRIBE microdata_2022)
),
cells AS (
    SELECT 2021 AS file_year, *
    FROM records_2021 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 2022 AS file_year, *
    FROM records_2022 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
commonest AS (
    SELECT file_year, column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY file_year, column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT file_year, column_name, count(cells.file_year) AS row_count,
       count(cells.file_year) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count, CAST(max(length(cell)) AS INTEGER) AS max_length,
       top_value, top_count
FROM table_columns
LEFT JOIN cells USING (file_year, column_name)
LEFT JOIN commonest USING (file_year, column_name)
GROUP BY ALL
