SELECT CAST(changed_at AS DATE) AS change_day, sg_uf_prova AS uf_prova,
       count(*) AS correction_count,
       count(*) FILTER (change_type = 'D') AS withdrawals,
       count(*) FILTER (published_at > changed_at + INTERVAL 24 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM messages)
GROUP BY ALL
