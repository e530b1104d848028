SELECT year, count(*) AS row_count, count(DISTINCT nu_inscricao) AS registrations
FROM gold
GROUP BY year
