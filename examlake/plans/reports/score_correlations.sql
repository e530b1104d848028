WITH pairs AS (
    SELECT sg_uf_prova,
           unnest([{'subject_a': 'ch', 'subject_b': 'cn', 'a': ch, 'b': cn},
                   ('ch', 'lc', ch, lc), ('ch', 'mt', ch, mt), ('ch', 'redacao', ch, redacao),
                   ('cn', 'lc', cn, lc), ('cn', 'mt', cn, mt), ('cn', 'redacao', cn, redacao),
                   ('lc', 'mt', lc, mt), ('lc', 'redacao', lc, redacao),
                   ('mt', 'redacao', mt, redacao)], recursive := true)
    FROM scored
    WHERE file_year = 2022
)
SELECT sg_uf_prova AS uf_prova, subject_a, subject_b, count(a + b) AS pair_count,
       if(count(DISTINCT a + 0 * b) > 1 AND count(DISTINCT b + 0 * a) > 1, corr(a, b), NULL)
           AS correlation
FROM pairs
GROUP BY 1, 2, 3
