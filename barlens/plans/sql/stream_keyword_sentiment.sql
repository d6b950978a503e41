SELECT keyword, run_at, run_at + INTERVAL 6 HOUR AS expires_at, searches, sentiment
FROM keyword_sentiment
WHERE expires_at > (SELECT max(run_at) FROM news_fetches)
QUALIFY run_at = max(run_at) OVER (PARTITION BY keyword)
