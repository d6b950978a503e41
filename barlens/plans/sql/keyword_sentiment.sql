SELECT run_at, keyword, count(*)::INT AS searches, avg(sentiment) AS sentiment
FROM source_sentiment
GROUP BY ALL
