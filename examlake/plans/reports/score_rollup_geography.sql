SELECT file_year,
       CASE grouping(no_regiao, sg_uf, co_municipio)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'nation' END AS geo_level,
       no_regiao, sg_uf, co_municipio, count(*) AS candidates,
       avg(cn) AS media_ciencia_natureza, avg(ch) AS media_ciencia_humanas,
       avg(lc) AS media_linguagem_codigos, avg(mt) AS media_matematica,
       avg(redacao) AS media_redacao
FROM complete LEFT JOIN municipalities ON co_municipio = co_municipio_prova
GROUP BY file_year, ROLLUP (no_regiao, sg_uf, co_municipio)
