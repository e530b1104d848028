SELECT 'gold' AS table_name, count(*) AS row_count, avg(redacao) AS mean_score FROM corrected_gold
UNION ALL
SELECT 'quarantined_corrections', count(*),
       avg(TRY_CAST(regexp_extract(nu_nota_redacao, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE))
FROM (SELECT DISTINCT * FROM messages ANTI JOIN changes USING (correction_id))
UNION ALL
SELECT 'validated_records', count(*), avg(redacao) FROM checked_records WHERE broken_rules = ''
UNION ALL
SELECT 'quarantined_records', count(*), avg(redacao) FROM checked_records WHERE broken_rules <> ''
UNION ALL
SELECT 'live_corrections', count(*), avg(redacao) FROM latest_changes WHERE change_type = 'U'
UNION ALL
SELECT 'live_score_alerts', count(*), avg(new_score) FROM score_alerts
UNION ALL
SELECT 'live_state_scores', count(*), avg(media_redacao) FROM live_state_scores
