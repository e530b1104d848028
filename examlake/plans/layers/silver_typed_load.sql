WITH typed AS (
    SELECT file_year, nu_inscricao, make_date(year, 1, 1) AS exam_date, tp_sexo, sg_uf_prova,
           TRY_CAST(regexp_extract(COLUMNS('^tp_(faixa_etaria|st_conclusao|escola)$'),
                                   '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER),
           cn, ch, lc, mt, redacao,
           list_count([nu_ano, tp_faixa_etaria, tp_st_conclusao, tp_escola,
                       nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]) AS texts
    FROM scored
    WHERE nu_nota_redacao IS NOT NULL
)
SELECT file_year, nu_inscricao, exam_date, tp_faixa_etaria, tp_sexo, tp_st_conclusao, tp_escola,
       sg_uf_prova, cn AS nu_nota_cn, ch AS nu_nota_ch, lc AS nu_nota_lc, mt AS nu_nota_mt,
       redacao AS nu_nota_redacao,
       CAST(texts - list_count([year(exam_date), tp_faixa_etaria, tp_st_conclusao, tp_escola,
                                cn, ch, lc, mt, redacao]) AS INTEGER) AS rejected_fields
FROM typed
