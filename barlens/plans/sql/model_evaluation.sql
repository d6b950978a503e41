SELECT * EXCLUDE (score_day) FROM score_metrics WHERE score_day IS NULL
