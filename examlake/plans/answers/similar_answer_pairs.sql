SELECT inscricao_a, inscricao_b, CAST(min(distance) AS INTEGER) AS differences
FROM alike_sheets
GROUP BY ALL
