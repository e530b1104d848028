WITH judged AS (
    SELECT *, coalesce(nu_inscricao NOT IN (
        SELECT nu_inscricao FROM latest_changes WHERE change_type = 'D'), true) AS stays
    FROM scored LEFT JOIN age_labels USING (tp_faixa_etaria)
    WHERE nu_nota_redacao IS NOT NULL
), states AS (
    SELECT count_if(stays) AS candidates,
           CAST(trunc(sum(CAST(nu_nota_redacao AS DECIMAL(28, 10))) FILTER (stays) * 200)
                AS HUGEINT) AS halves
    FROM judged
    WHERE file_year = 2022 AND nu_inscricao IS NOT NULL AND cn + ch + lc + mt + redacao IS NOT NULL
    GROUP BY sg_uf_prova
), stored(table_name, stays, amount) AS (
    SELECT 'silver_' || file_year, stays, redacao FROM judged
    UNION ALL
    SELECT 'gold', stays, redacao FROM judged WHERE file_year = 2022
    UNION ALL
    SELECT 'mart_age_sex', bool_or(stays), count_if(stays) FROM judged WHERE file_year = 2022
    GROUP BY year, coalesce(age_label, tp_faixa_etaria), tp_sexo
    UNION ALL
    SELECT 'mart_state_scores', candidates > 0,
           sign(halves) * ((abs(halves) + candidates) // (2 * nullif(candidates, 0))) / 100
    FROM states
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(amount) FILTER (stays), 0) AS control_total
FROM unnest(['silver_2021', 'silver_2022', 'gold', 'mart_age_sex', 'mart_state_scores'])
    AS published(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
