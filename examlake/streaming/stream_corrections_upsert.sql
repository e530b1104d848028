SELECT nu_inscricao, correction_id, changed_at, nu_ano, tp_faixa_etaria, tp_sexo, tp_st_conclusao,
       tp_escola, co_municipio_prova, no_municipio_prova, sg_uf_prova,
       nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao
FROM latest_changes
WHERE change_type = 'U'
