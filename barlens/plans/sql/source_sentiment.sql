SELECT fetch_id, run_at, keyword, source, count(compound)::INT AS scored_articles,
       coalesce(sum(compound * weight) / sum(weight), 0) AS sentiment
FROM news_searches
LEFT JOIN (SELECT * FROM article_sentiment JOIN article_weights USING (fetch_id, article_no)) USING (fetch_id)
GROUP BY ALL
