SELECT * FROM live_state_scores
