SELECT symbol, fetch_id, fetched_at AS last_fetch_at, body,
       coalesce(json_array_length(response, '$.prices'), 0)::INT AS price_records
FROM checked_fetches
WHERE response IS NOT NULL
QUALIFY n = max(n) OVER (PARTITION BY symbol)
