SELECT * FROM score_alerts
