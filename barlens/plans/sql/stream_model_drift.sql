SELECT * FROM score_metrics WHERE score_day IS NOT NULL
