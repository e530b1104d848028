SELECT nu_inscricao, file_year, cn AS nu_nota_cn, ch AS nu_nota_ch, lc AS nu_nota_lc,
       mt AS nu_nota_mt, redacao AS nu_nota_redacao,
       count(*) OVER (PARTITION BY nu_inscricao) AS source_rows
FROM scored
WHERE nu_inscricao IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nu_inscricao
    ORDER BY file_year DESC, list_count([cn, ch, lc, mt, redacao]) DESC, redacao DESC NULLS LAST,
             cn DESC NULLS LAST, ch DESC NULLS LAST, lc DESC NULLS LAST, mt DESC NULLS LAST) = 1
