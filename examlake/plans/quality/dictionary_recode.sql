SELECT nu_inscricao AS inscricao,
       coalesce(of_tp_sexo.code_label, tp_sexo) AS tp_sexo,
       coalesce(of_tp_cor_raca.code_label, tp_cor_raca) AS tp_cor_raca,
       coalesce(of_tp_st_conclusao.code_label, tp_st_conclusao) AS tp_st_conclusao,
       coalesce(of_tp_status_redacao.code_label, tp_status_redacao) AS tp_status_redacao,
       coalesce(of_q002.code_label, q002) AS q002,
       coalesce(of_q006.code_label, q006) AS q006,
       coalesce(of_q025.code_label, q025) AS q025,
       CAST(list_count([tp_sexo, tp_cor_raca, tp_st_conclusao, tp_status_redacao, q002, q006, q025])
            - list_count([of_tp_sexo.code, of_tp_cor_raca.code, of_tp_st_conclusao.code,
                          of_tp_status_redacao.code, of_q002.code, of_q006.code, of_q025.code])
            AS INTEGER) AS unlabelled
FROM gold
LEFT JOIN code_labels AS of_tp_sexo
    ON of_tp_sexo.field_name = 'tp_sexo' AND of_tp_sexo.code = tp_sexo
LEFT JOIN code_labels AS of_tp_cor_raca
    ON of_tp_cor_raca.field_name = 'tp_cor_raca' AND of_tp_cor_raca.code = tp_cor_raca
LEFT JOIN code_labels AS of_tp_st_conclusao
    ON of_tp_st_conclusao.field_name = 'tp_st_conclusao' AND of_tp_st_conclusao.code = tp_st_conclusao
LEFT JOIN code_labels AS of_tp_status_redacao
    ON of_tp_status_redacao.field_name = 'tp_status_redacao' AND of_tp_status_redacao.code = tp_status_redacao
LEFT JOIN code_labels AS of_q002
    ON of_q002.field_name = 'q002' AND of_q002.code = q002
LEFT JOIN code_labels AS of_q006
    ON of_q006.field_name = 'q006' AND of_q006.code = q006
LEFT JOIN code_labels AS of_q025
    ON of_q025.field_name = 'q025' AND of_q025.code = q025
