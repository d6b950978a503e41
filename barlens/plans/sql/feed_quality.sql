WITH stamped AS (
    SELECT *, json_extract_string(body, '$.timestamp') AS written,
           CASE WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d')
                THEN epoch_us(try_cast(written AS TIMESTAMPTZ)) END AS stamp,
           list_contains(json_keys(body), 'timestamp') AND stamp IS NULL AS is_unreadable,
           (SELECT epoch_us(max(fetched_at)) FROM price_fetches) AS now
    FROM snapshot_cache_upsert
)
SELECT symbol, CASE WHEN stamp IS NOT NULL THEN greatest(1 - (now - stamp) / 3.6e9 / 24, 0) END AS freshness,
       CASE WHEN is_unreadable OR price_records = 0 THEN NULL
            WHEN list_has_all(json_keys(body, '$.prices[0]'), ['open', 'high', 'low', 'close', 'volume'])
                THEN 1 ELSE 0.5 END::DOUBLE AS completeness,
       CASE WHEN is_unreadable THEN 0.3 END::DOUBLE AS error_score
FROM stamped
