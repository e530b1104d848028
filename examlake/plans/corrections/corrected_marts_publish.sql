WITH judged AS (
    SELECT *, nu_inscricao IS NOT NULL AND cn + ch + lc + mt + redacao IS NOT NULL AS is_complete,
           CASE tp_escola WHEN '1' THEN 'Não Respondeu' WHEN '2' THEN 'Pública'
                          WHEN '3' THEN 'Privada' ELSE tp_escola END AS school_label
    FROM corrected_gold
), sums AS (
    SELECT sg_uf_prova AS uf_prova, count(*) AS gold_rows,
           count(DISTINCT (year, tp_faixa_etaria, tp_sexo, tp_st_conclusao, school_label,
                           no_municipio_prova)) AS school_city_cells,
           count(DISTINCT (year, tp_faixa_etaria, tp_sexo, tp_st_conclusao, tp_escola,
                           co_municipio_prova)) AS city_code_cells,
           count(*) FILTER (is_complete) AS extract_rows,
           CAST(trunc(sum(TRY_CAST(COLUMNS('^nu_nota_(cn|ch|lc|mt|redacao)$') AS DECIMAL(28, 10)))
                      FILTER (is_complete) * 200) AS HUGEINT) AS "\1"
    FROM judged
    GROUP BY sg_uf_prova
), rounded AS (
    SELECT *, [sign(halves) * ((abs(halves) + extract_rows) // (2 * nullif(extract_rows, 0))) / 100
               FOR halves IN [cn, ch, lc, mt, redacao]] AS means
    FROM sums
)
SELECT uf_prova, school_city_cells, gold_rows AS school_city_total,
       city_code_cells, gold_rows AS city_code_total, extract_rows,
       means[1] AS media_ciencia_natureza, means[2] AS media_ciencia_humanas,
       means[3] AS media_linguagem_codigos, means[4] AS media_matematica, means[5] AS media_redacao
FROM rounded
