SELECT run_at,
       CASE WHEN computed_at = run_at THEN 'fresh' WHEN computed_at < run_at THEN 'cached'
            ELSE 'neutral' END AS status,
       coalesce(sentiment, 0) AS sentiment, computed_at
FROM (SELECT DISTINCT run_at FROM news_fetches)
LEFT JOIN cached_sentiments ON computed_at <= run_at AND run_at < computed_at + INTERVAL 6 HOUR
