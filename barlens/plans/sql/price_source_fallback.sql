WITH offers AS (
    SELECT symbol, bar_ts, 1 AS choice, open, high, low, close, volume
    FROM response_bars
    WHERE fetch_id IN (SELECT arg_max(fetch_id, n) FROM checked_fetches GROUP BY symbol)
    UNION ALL
    SELECT symbol, bar_ts, 2, open, high, low, close, volume
    FROM csv_bar_import
    WHERE file_id IN (SELECT last(file_id ORDER BY saved_at, file_id) FROM price_files GROUP BY symbol)
    UNION ALL
    SELECT symbol, bar_ts, 3, open, high, low, close, volume
    FROM response_bars
    WHERE fetch_id IN (SELECT fetch_id FROM snapshot_cache_upsert)
    UNION ALL
    SELECT symbol, bar_ts, 4, open, high, low, close, volume FROM recent_bars
)
SELECT symbol, bar_ts, ['live', 'file', 'cache', 'history'][choice] AS source,
       open, high, low, close, volume
FROM offers
QUALIFY choice = min(choice) OVER (PARTITION BY symbol)
