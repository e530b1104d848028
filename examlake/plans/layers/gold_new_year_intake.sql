WITH earlier AS (
    SELECT * FROM records_2021 WHERE nu_nota_redacao IS NOT NULL AND trim(nu_ano, ' ') = '2021'
), delivered AS (
    SELECT * FROM loadable_lines
    WHERE fields[list_position(names, 'nu_nota_redacao')] <> ''
      AND trim(fields[list_position(names, 'nu_ano')], ' ') = '2023'
), cells AS (
    SELECT 2021 AS year, name, cell FROM earlier UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 2023, name, nullif(fields[list_position(names, name)], '')
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM delivered)
    WHERE regexp_full_match(name, '[a-z][a-z0-9_]*')
      AND name NOT IN ('year', 'inscricao', 'faixa_etaria')
), years(year, row_count) AS (
    SELECT 2021, count(*) FROM earlier UNION ALL SELECT 2023, count(*) FROM delivered
), columns_by_year AS (
    SELECT *, unnest((SELECT list(DISTINCT name) FROM cells)) AS name FROM years WHERE row_count > 0
)
SELECT year,
       CASE name WHEN 'nu_inscricao' THEN 'inscricao' WHEN 'tp_faixa_etaria' THEN 'faixa_etaria'
                 ELSE name END AS column_name,
       row_count, count(cell) AS filled_count, count(DISTINCT cell) AS distinct_count
FROM columns_by_year LEFT JOIN cells USING (year, name)
GROUP BY ALL
