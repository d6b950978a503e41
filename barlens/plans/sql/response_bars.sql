-- The usable bars of every successful response, one per fetch and time.
WITH elements AS (
    SELECT fetch_id, symbol, n, unnest(prices) AS element, generate_subscripts(prices, 1) AS place
    FROM (SELECT *, json_extract(response, '$.prices[*]') AS prices FROM checked_fetches)
), fields AS (
    SELECT *, json_extract_string(element, '$.date') AS written,
           [CASE WHEN json_type(element, '$.' || name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract_string(element, '$.' || name) AS DOUBLE) END
            FOR name IN ['open', 'high', 'low', 'close', 'volume']] AS numbers
    FROM elements
)
SELECT symbol, try_cast(written AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS bar_ts,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       numbers[5] AS volume, fetch_id, n
FROM fields
WHERE regexp_matches(written, '^\d{4}-\d\d-\d\d') AND bar_ts IS NOT NULL
  AND len([x FOR x IN numbers IF isfinite(x)]) = 5
QUALIFY place = max(place) OVER (PARTITION BY fetch_id, bar_ts)
