SELECT file_name, line_no,
       nullif(fields[list_position(names, 'nu_inscricao')], '') AS nu_inscricao,
       nullif(fields[list_position(names, 'nu_ano')], '') AS nu_ano,
       nullif(fields[list_position(names, 'tp_faixa_etaria')], '') AS tp_faixa_etaria,
       nullif(fields[list_position(names, 'tp_sexo')], '') AS tp_sexo,
       nullif(fields[list_position(names, 'tp_st_conclusao')], '') AS tp_st_conclusao,
       nullif(fields[list_position(names, 'tp_escola')], '') AS tp_escola,
       nullif(fields[list_position(names, 'co_municipio_prova')], '') AS co_municipio_prova,
       nullif(fields[list_position(names, 'no_municipio_prova')], '') AS no_municipio_prova,
       nullif(fields[list_position(names, 'sg_uf_prova')], '') AS sg_uf_prova,
       nullif(fields[list_position(names, 'nu_nota_cn')], '') AS nu_nota_cn,
       nullif(fields[list_position(names, 'nu_nota_ch')], '') AS nu_nota_ch,
       nullif(fields[list_position(names, 'nu_nota_lc')], '') AS nu_nota_lc,
       nullif(fields[list_position(names, 'nu_nota_mt')], '') AS nu_nota_mt,
       nullif(fields[list_position(names, 'nu_nota_redacao')], '') AS nu_nota_redacao
FROM data_lines
WHERE line_text NOT IN ('', header_text) AND fields IS NOT NULL AND names IS NOT NULL
