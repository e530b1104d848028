WITH files AS (
    SELECT file_name, count(*) AS line_count,
           CAST(sum(octet_length(raw_line)) AS BIGINT) AS byte_count,
           CASE WHEN bool_and(regexp_full_match(hex(raw_line), '([0-7].)*')) THEN 'ascii'
                WHEN bool_and(TRY(decode(raw_line)) IS NOT NULL) THEN 'utf-8'
                ELSE 'iso-8859-1' END AS charset,
           list(raw_line ORDER BY line_no) AS lines
    FROM delivery_lines
    GROUP BY file_name
)
SELECT * EXCLUDE lines, nullif(min(file_name) OVER (PARTITION BY lines), file_name) AS copy_of
FROM files
