SELECT nu_inscricao AS inscricao, cn AS nota_ciencia_natureza, ch AS nota_ciencias_humanas,
       lc AS nota_linguagem_codigos, mt AS nota_matematica, redacao AS nota_redacao,
       coalesce(age_label, tp_faixa_etaria) AS faixa_etaria, sg_uf_prova AS uf_prova
FROM complete LEFT JOIN age_labels USING (tp_faixa_etaria)
WHERE file_year = 2022
