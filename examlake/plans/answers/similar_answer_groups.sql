WITH RECURSIVE links(one, other) AS MATERIALIZED (
    SELECT inscricao_a, inscricao_b FROM alike_sheets
    UNION
    SELECT inscricao_b, inscricao_a FROM alike_sheets
),
reached(nu_inscricao, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT nu_inscricao, other FROM reached JOIN links ON one = member
)
SELECT nu_inscricao, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
