-- Each price fetch once, in order per symbol, with its parsed response if it succeeded.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, fetch_id) AS n,
       CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN try_cast(body AS JSON) END AS response
FROM (SELECT DISTINCT * FROM price_fetches)
