WITH aged AS (
    SELECT *, CASE WHEN regexp_matches(published_at, '^\d{4}-\d\d-\d\d')
                   THEN (epoch_us(run_at) - epoch_us(try_cast(published_at AS TIMESTAMPTZ))) / 3.6e9 END AS age
    FROM news_articles
    WHERE description <> ''
)
SELECT fetch_id, article_no, if(age IS NULL, 0.7, greatest(0.5, least(1, 1 - age / 72))) AS recency,
       if(regexp_matches(lower(title), 'nifty|market'), 1.5, 1)::DOUBLE AS relevance,
       recency * relevance AS weight
FROM aged
