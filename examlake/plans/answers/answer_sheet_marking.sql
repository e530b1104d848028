SELECT nu_inscricao, co_prova_mt,
       CAST(count(*) FILTER (is_right) AS INTEGER) AS right_count,
       CAST(count(*) FILTER (NOT is_right AND mark <> '.') AS INTEGER) AS wrong_count,
       CAST(count(*) FILTER (NOT is_right AND mark = '.') AS INTEGER) AS unmarked_count
FROM sheets LEFT JOIN responses USING (sheet_no)
GROUP BY sheet_no, nu_inscricao, co_prova_mt
