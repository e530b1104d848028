WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', published_at) AS DATE) AS month_start FROM messages
),
known AS (
    SELECT month_start, changes.*
    FROM months JOIN changes ON published_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, nu_inscricao ORDER BY changed_at DESC, correction_id DESC) = 1
),
filed AS (
    SELECT unnest((SELECT list(month_start) FROM months)) AS month_start,
           nu_inscricao, sg_uf_prova, redacao
    FROM gold
),
standing AS (
    SELECT month_start, sg_uf_prova, redacao
    FROM filed ANTI JOIN known USING (month_start, nu_inscricao)
    UNION ALL
    SELECT month_start, sg_uf_prova, redacao FROM known WHERE change_type = 'U'
)
SELECT month_start, sg_uf_prova AS uf_prova, count(*) AS candidates, avg(redacao) AS media_redacao
FROM standing
WHERE redacao IS NOT NULL
GROUP BY ALL
