WITH compared AS (
    SELECT nu_inscricao, column_name, count(*) AS source_rows,
           count(DISTINCT coalesce(cell, '')) AS versions
    FROM records_2022
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (nu_inscricao))))
    WHERE nu_inscricao IS NOT NULL
    GROUP BY ALL
)
SELECT nu_inscricao, source_rows,
       string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM compared WHERE versions > 1 GROUP BY ALL
