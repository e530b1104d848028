WITH sums AS (
    SELECT sg_uf_prova, count(*) AS candidates,
           CAST(trunc(sum(CAST(COLUMNS('^nu_nota_(cn|ch|lc|mt|redacao)$') AS DECIMAL(28, 10))) * 200)
                AS HUGEINT) AS "\1"
    FROM complete
    WHERE file_year = 2022
    GROUP BY sg_uf_prova
),
rounded AS (
    SELECT sg_uf_prova,
           [sign(halves) * ((abs(halves) + candidates) // (2 * candidates)) / 100
            FOR halves IN [cn, ch, lc, mt, redacao]] AS means
    FROM sums
)
SELECT sg_uf_prova AS uf_prova,
       means[1] AS media_ciencia_natureza,
       means[2] AS media_ciencia_humanas,
       means[3] AS media_linguagem_codigos,
       means[4] AS media_matematica,
       means[5] AS media_redacao
FROM rounded
