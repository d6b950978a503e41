WITH RECURSIVE listed AS (
    SELECT *, list_position(['market', 'stocks', 'finance', 'economy'], keyword) AS place
    FROM news_searches
    WHERE place > 0
), refills AS (
    SELECT unnest([6, 0]) AS cache_hours, (SELECT min(run_at) FROM listed) AS filled_at
    UNION ALL
    SELECT cache_hours, (SELECT min(run_at) FROM listed
                         WHERE run_at > filled_at AND run_at >= filled_at + to_hours(cache_hours))
    FROM refills
    WHERE filled_at IS NOT NULL
), entries AS (
    SELECT cache_hours, filled_at, avg(sentiment) AS tone
    FROM refills JOIN keyword_sentiment ON run_at = filled_at
    WHERE keyword IN (SELECT keyword FROM listed)
    GROUP BY ALL
), runs AS (
    SELECT r.cache_hours, run_at, filled_at, tone
    FROM (SELECT DISTINCT run_at, unnest([6, 0]) AS cache_hours FROM news_fetches) r
    LEFT JOIN entries e ON e.cache_hours = r.cache_hours AND filled_at <= run_at
        AND (run_at = filled_at OR run_at < filled_at + to_hours(r.cache_hours))
), picks AS (
    SELECT r.cache_hours, r.run_at, s.fetch_id
    FROM runs r
    JOIN refills f ON f.cache_hours = r.cache_hours AND f.filled_at < r.run_at
        AND f.filled_at::DATE = r.run_at::DATE
    JOIN listed s ON s.run_at = f.filled_at
    WHERE r.filled_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY r.cache_hours, r.run_at
                               ORDER BY place, source, s.run_at DESC, s.fetch_id DESC) = 1
), aged AS (
    SELECT cache_hours, p.run_at, compound, relevance,
           CASE WHEN regexp_matches(published_at, '^\d{4}-\d\d-\d\d')
                THEN (epoch_us(p.run_at) - epoch_us(try_cast(published_at AS TIMESTAMPTZ))) / 3.6e9 END AS age
    FROM picks p JOIN news_articles USING (fetch_id)
    JOIN article_sentiment USING (fetch_id, article_no) JOIN article_weights USING (fetch_id, article_no)
), archived AS (
    SELECT cache_hours, run_at, sum(compound * weight) / sum(weight) AS archived_tone
    FROM (SELECT *, relevance * if(age IS NULL, 0.7, greatest(0.5, least(1, 1 - age / 72))) AS weight FROM aged)
    GROUP BY ALL
)
SELECT cache_hours, run_at,
       CASE WHEN filled_at = run_at THEN 'fresh' WHEN filled_at < run_at THEN 'cached'
            WHEN fetch_id IS NOT NULL THEN 'archive' ELSE 'neutral' END AS status,
       coalesce(tone, archived_tone, 0) AS sentiment,
       if(fetch_id IS NULL, filled_at, run_at) AS computed_at, fetch_id
FROM runs LEFT JOIN picks USING (cache_hours, run_at) LEFT JOIN archived USING (cache_hours, run_at)
