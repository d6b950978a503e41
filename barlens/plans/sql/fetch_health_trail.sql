WITH calls AS (
    SELECT fetch_id, symbol, n, count(response) OVER (PARTITION BY symbol ORDER BY n) AS successes,
           CASE WHEN response IS NOT NULL THEN 'ok' WHEN http_status >= 400 THEN 'http_error'
                WHEN failure = 'timeout' THEN 'timeout' ELSE 'error' END AS outcome
    FROM checked_fetches
)
SELECT fetch_id, symbol, outcome,
       (10 - sum(list_position(['ok', 'timeout', 'http_error', 'error'], outcome) - 1)
                 OVER (PARTITION BY symbol, successes ORDER BY n))::DOUBLE / 10 AS health,
       health < 0.5 AS use_fallback
FROM calls
