SELECT year, coalesce(age_label, tp_faixa_etaria) AS faixa_etaria, tp_sexo, count(*) AS count
FROM scored LEFT JOIN age_labels USING (tp_faixa_etaria)
WHERE nu_nota_redacao IS NOT NULL
GROUP BY ALL
