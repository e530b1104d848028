"""Statistical models of scores and attendance."""
