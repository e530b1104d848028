SELECT file_name, line_no,
       CASE WHEN line_text = '' THEN 'empty_line'
            WHEN line_text = header_text THEN 'repeated_header'
            WHEN fields IS NULL OR names IS NULL THEN 'stray_quote'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
       line_text
FROM data_lines
WHERE reason IS NOT NULL
