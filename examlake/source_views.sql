WITH
-- The raw tables with empty text as null.
records_2021 AS (SELECT nullif(COLUMNS(*), '') FROM microdata_2021),
records_2022 AS (SELECT nullif(COLUMNS(*), '') FROM microdata_2022),
records AS (
    SELECT 2021 AS file_year, * FROM records_2021
    UNION ALL BY NAME
    SELECT 2022 AS file_year, * FROM records_2022
),
messages AS (
    SELECT correction_id, changed_at, published_at,
           nullif(COLUMNS(* EXCLUDE (correction_id, changed_at, published_at)), '')
    FROM corrections
),
-- Records with their scores as numbers: cn, ch, lc, mt, redacao and comp1 to comp5.
scored AS (
    SELECT *,
           TRY_CAST(regexp_extract(COLUMNS('^nu_nota_(.*)'), '^ *(-?[0-9]+([.][0-9]+)?) *$', 1)
                    AS DOUBLE) AS "\1",
           TRY_CAST(regexp_extract(nu_ano, '^ *([0-9]{4}) *$', 1) AS INTEGER) AS year
    FROM records
),
gold AS (SELECT * FROM scored WHERE file_year = 2022 AND nu_nota_redacao IS NOT NULL),
complete AS (
    SELECT *,
           (cn + ch + lc + mt + redacao) / 5 AS overall,
           list_sum(TRY_CAST([nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]
                             AS DECIMAL(28, 10)[])) AS total
    FROM scored
    WHERE nu_inscricao IS NOT NULL AND cn + ch + lc + mt + redacao IS NOT NULL
),
scores AS (
    SELECT * FROM scored UNPIVOT (score FOR subject IN (cn, ch, lc, mt, redacao))
),
age_labels AS (
    SELECT CAST(band AS VARCHAR) AS tp_faixa_etaria,
           CASE WHEN band = 1 THEN 'Menor de 17 anos'
                WHEN band <= 10 THEN (band + 15) || ' anos'
                WHEN band <= 19 THEN 'Entre ' || (5 * band - 29) || ' e ' || (5 * band - 25) || ' anos'
                ELSE 'Maior 70' END AS age_label
    FROM range(1, 21) AS bands(band)
),
-- The corrections that can be applied, each once, and the latest of each registration.
changes AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(COLUMNS('^nu_nota_(.*)'), '^ *(-?[0-9]+([.][0-9]+)?) *$', 1)
                    AS DOUBLE) AS "\1",
           TRY_CAST(regexp_extract(nu_ano, '^ *([0-9]{4}) *$', 1) AS INTEGER) AS year
    FROM messages
    WHERE nu_inscricao IS NOT NULL AND change_type IN ('U', 'D')
),
latest_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY nu_inscricao ORDER BY changed_at DESC, correction_id DESC) = 1
),
corrected_gold AS (
    SELECT * FROM gold ANTI JOIN latest_changes USING (nu_inscricao)
    UNION ALL BY NAME
    SELECT * FROM latest_changes WHERE change_type = 'U' AND nu_nota_redacao IS NOT NULL
),
-- What the validation and two of the streams store.
checked_records AS (
    SELECT file_year, nu_inscricao, redacao,
           concat_ws(',',
               if(regexp_full_match(nu_inscricao, '[0-9]{12}'), NULL, 'id'),
               if(nu_ano = CAST(file_year AS VARCHAR), NULL, 'year'),
               if(regexp_full_match(tp_faixa_etaria, '[1-9]|1[0-9]|20'), NULL, 'age'),
               if(tp_sexo IN ('F', 'M'), NULL, 'sex'),
               if(tp_escola IN ('1', '2', '3'), NULL, 'school'),
               if(co_municipio IS NULL, 'city', NULL),
               if(list_count([nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao])
                  > len([x FOR x IN [cn, ch, lc, mt, redacao] IF x BETWEEN 0 AND 1000]), 'score', NULL),
               if([x IS NOT DISTINCT FROM '1'
                   FOR x IN [tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt]]
                  <> [x IS NOT NULL FOR x IN [nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt]],
                  'presence', NULL),
               if(abs(comp1 + comp2 + comp3 + comp4 + comp5 - redacao) > 1e-11, 'essay_sum', NULL)
           ) AS broken_rules
    FROM scored LEFT JOIN municipalities ON co_municipio = co_municipio_prova AND sg_uf = sg_uf_prova
),
score_alerts AS (
    WITH filed AS (
        SELECT nu_inscricao, subject, max(score) AS filed_score
        FROM scores
        WHERE file_year = 2022
        GROUP BY ALL
    )
    SELECT correction_id, subject, nu_inscricao, filed_score, new_score
    FROM (SELECT * FROM changes UNPIVOT (new_score FOR subject IN (cn, ch, lc, mt, redacao)))
    JOIN filed USING (nu_inscricao, subject)
    WHERE change_type = 'U' AND round(abs(new_score - filed_score), 10) >= 100
),
live_state_scores AS (
    SELECT sg_uf_prova AS uf_prova, count(*) AS candidates,
           avg(cn) AS media_ciencia_natureza, avg(ch) AS media_ciencia_humanas,
           avg(lc) AS media_linguagem_codigos, avg(mt) AS media_matematica,
           avg(redacao) AS media_redacao
    FROM (
        SELECT DISTINCT nu_inscricao, sg_uf_prova, cn, ch, lc, mt, redacao
        FROM complete
        WHERE file_year = 2022
    )
    GROUP BY ALL
),
-- Delivered lines as text, and as fields unless they have a stray quote.
decoded_lines AS (
    SELECT file_name, line_no,
           coalesce(
               regexp_replace(TRY(decode(raw_line)), '^\x{FEFF}', ''),
               regexp_replace(
                   array_to_string([chr(CAST('0x' || byte AS INTEGER))
                                    FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''),
                   '^\x{EF}\x{BB}\x{BF}', '')) AS line_text
    FROM delivery_lines
),
split_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ';', '(("[^"]*"|[^";]*);)+')
                THEN [replace(field[:-2], '"', '')
                      FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^";]*);')]
           END AS fields
    FROM decoded_lines
),
data_lines AS (
    SELECT line.*, head.line_text AS header_text, [lower(name) FOR name IN head.fields] AS names
    FROM split_lines AS line JOIN split_lines AS head USING (file_name)
    WHERE head.is_header AND NOT line.is_header
),
-- The files whose bytes are the beginning of a longer file, or the whole of an earlier one.
whole_files AS (
    SELECT file_name, count(*) AS line_count,
           string_agg(hex(raw_line), ' ' ORDER BY line_no) AS content
    FROM delivery_lines GROUP BY 1
),
redundant_files AS (
    SELECT own.file_name, own.line_count, other.file_name AS contained_in,
           other.line_count - own.line_count AS lines_lacking
    FROM whole_files AS own JOIN whole_files AS other ON starts_with(other.content, own.content)
    QUALIFY contained_in <> own.file_name AND row_number() OVER (
        PARTITION BY own.file_name
        ORDER BY lines_lacking DESC, length(other.content) DESC, contained_in) = 1
),
loadable_lines AS (
    SELECT * FROM data_lines ANTI JOIN redundant_files USING (file_name)
    WHERE line_text NOT IN ('', header_text) AND len(fields) = len(names)
),
-- Answer sheets, and a row for each of their questions.
sheets AS MATERIALIZED (
    SELECT row_number() OVER () AS sheet_no,
           nu_inscricao, tp_sexo, co_municipio_prova, co_prova_mt, tx_respostas_mt, mt
    FROM scored
    WHERE file_year = 2022 AND length(tx_respostas_mt) = 45
      AND co_prova_mt IN (SELECT co_prova FROM booklet_keys)
),
responses AS (
    SELECT sheet_no, co_posicao, co_item, substring(tx_respostas_mt, co_posicao, 1) AS mark,
           mark = tx_gabarito AS is_right
    FROM sheets JOIN booklet_keys ON co_prova = co_prova_mt
    WHERE tx_gabarito <> '' AND co_posicao BETWEEN 1 AND 45
),
examined_sheets AS (
    SELECT * FROM sheets
    WHERE len(regexp_extract_all(tx_respostas_mt, '[A-E]')) >= 40
      AND sheet_no NOT IN (SELECT sheet_no FROM responses GROUP BY 1 HAVING count_if(is_right) > 30)
),
alike_sheets AS (
    SELECT a.nu_inscricao AS inscricao_a, b.nu_inscricao AS inscricao_b,
           len([i FOR i IN range(1, 46) IF a.tx_respostas_mt[i] <> b.tx_respostas_mt[i]]) AS distance
    FROM examined_sheets AS a JOIN examined_sheets AS b USING (co_municipio_prova, co_prova_mt)
    WHERE a.nu_inscricao < b.nu_inscricao AND distance <= 3
)
