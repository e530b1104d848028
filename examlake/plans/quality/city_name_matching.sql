WITH spellings AS (
    SELECT co_municipio_prova, no_municipio_prova, sg_uf_prova, count(*) AS row_count,
           trim(regexp_replace(strip_accents(lower(sg_uf_prova)), ' +', ' ', 'g'), ' ') AS state,
           trim(regexp_replace(strip_accents(lower(no_municipio_prova)), ' +', ' ', 'g'), ' ') AS name
    FROM records_2022
    GROUP BY ALL
),
register AS (
    SELECT co_municipio,
           trim(regexp_replace(strip_accents(lower(sg_uf)), ' +', ' ', 'g'), ' ') AS state,
           trim(regexp_replace(strip_accents(lower(no_municipio)), ' +', ' ', 'g'), ' ') AS name
    FROM municipalities
),
tested AS (
    SELECT s.*,
           (SELECT min(co_municipio) FROM register WHERE co_municipio = co_municipio_prova) AS by_code,
           (SELECT if(count(*) = 1, min(co_municipio), NULL) FROM register AS r
            WHERE r.state = s.state AND r.name = s.name) AS by_name,
           -- Edits are spelled out because DuckDB's levenshtein counts bytes, not characters.
           (SELECT if(count(*) = 1, min(co_municipio), NULL) FROM register AS r
            WHERE r.state = s.state AND r.name <> s.name
              AND abs(length(r.name) - length(s.name)) <= 1
              AND list_bool_or([r.name[:i] = s.name[:i]
                                AND (r.name[i + 2:] IN (s.name[i + 2:], s.name[i + 1:])
                                     OR r.name[i + 1:] = s.name[i + 2:])
                                FOR i IN range(length(r.name) + 1)])) AS by_near_name
    FROM spellings AS s
)
SELECT co_municipio_prova, no_municipio_prova, sg_uf_prova, row_count,
       CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name'
            WHEN by_near_name IS NOT NULL THEN 'near_name' ELSE 'none' END AS matched_by,
       coalesce(by_code, by_name, by_near_name) AS co_municipio
FROM tested
