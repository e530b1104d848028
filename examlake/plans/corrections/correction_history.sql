SELECT correction_id, nu_inscricao, CAST(row_number() OVER decided AS INTEGER) AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER decided AS valid_to,
       cn AS nu_nota_cn, ch AS nu_nota_ch, lc AS nu_nota_lc, mt AS nu_nota_mt,
       redacao AS nu_nota_redacao
FROM changes
WINDOW decided AS (PARTITION BY nu_inscricao ORDER BY changed_at, correction_id)
QUALIFY change_type = 'U'
