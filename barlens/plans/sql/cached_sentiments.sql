-- The runs that refill the six-hour cache, each with its market sentiment.
WITH RECURSIVE refills AS (
    SELECT min(run_at) AS computed_at FROM keyword_sentiment
    UNION ALL
    SELECT (SELECT min(run_at) FROM keyword_sentiment WHERE run_at >= computed_at + INTERVAL 6 HOUR)
    FROM refills
    WHERE computed_at IS NOT NULL
)
SELECT computed_at, avg(sentiment) AS sentiment
FROM refills JOIN keyword_sentiment ON run_at = computed_at
GROUP BY computed_at
