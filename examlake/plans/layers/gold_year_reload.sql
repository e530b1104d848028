SELECT year, nu_inscricao AS inscricao, tp_faixa_etaria AS faixa_etaria, tp_sexo,
       co_municipio_prova, sg_uf_prova,
       nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_lingua, q025
FROM scored
WHERE nu_nota_redacao IS NOT NULL AND year = file_year
