SELECT year, coalesce(age_label, tp_faixa_etaria) AS faixa_etaria, tp_sexo, count(*) AS count
FROM gold LEFT JOIN age_labels USING (tp_faixa_etaria)
GROUP BY ALL
