WITH counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM records_2022
    WHERE nu_nota_redacao IS NOT NULL
),
positions AS (
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS column_position
    FROM (DESCRIBE microdata_2022)
)
SELECT column_name, column_position, row_count, filled_count
FROM (SELECT * FROM counts UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE row_count))))
JOIN positions USING (column_name)
