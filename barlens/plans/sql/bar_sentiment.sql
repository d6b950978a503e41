SELECT symbol, bar_ts, coalesce(sentiment, 0) AS sentiment, computed_at
FROM numbered_bars
LEFT JOIN cached_sentiments ON computed_at <= bar_ts AND bar_ts < computed_at + INTERVAL 6 HOUR
