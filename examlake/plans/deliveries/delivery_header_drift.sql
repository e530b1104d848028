WITH headers AS (
    SELECT file_name, string_split(lower(replace(line_text, '"', '')), ';') AS names,
           ['nu_inscricao', 'nu_ano', 'tp_faixa_etaria', 'tp_sexo', 'tp_st_conclusao', 'tp_escola',
            'co_municipio_prova', 'no_municipio_prova', 'sg_uf_prova',
            'nu_nota_cn', 'nu_nota_ch', 'nu_nota_lc', 'nu_nota_mt', 'nu_nota_redacao'] AS expected
    FROM split_lines
    WHERE is_header
),
compared AS (
    SELECT file_name, CAST(len(names) AS INTEGER) AS field_count,
           [name FOR name IN expected IF NOT list_contains(names, name)] AS missing_columns,
           [name FOR name IN names IF NOT list_contains(expected, name)] AS extra_columns,
           [name FOR name IN names IF len([other FOR other IN names IF other = name]) > 1]
               AS repeated_columns,
           [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
    FROM headers
)
SELECT file_name, field_count,
       coalesce(list_aggregate(list_sort(list_distinct(COLUMNS('_columns$'))), 'string_agg', ','), ''),
       places = list_sort(places) AS in_order
FROM compared
