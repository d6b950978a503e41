WITH delivered AS (
    SELECT symbol, count(*) AS deliveries, count(DISTINCT load_id) AS loads FROM price_bars GROUP BY symbol
)
SELECT symbol, deliveries, deliveries - loads AS repeated,
       (loads - coalesce(sum(versions), 0))::BIGINT AS unusable, count(bar_ts) AS bars,
       count(*) FILTER (versions > 1) AS corrected, count(*) FILTER (repaired) AS inconsistent,
       count(*) FILTER (bar_ts::TIME NOT BETWEEN TIME '09:15:00' AND TIME '15:30:00') AS off_hours
FROM delivered
LEFT JOIN (SELECT symbol, bar_ts, versions, repaired FROM bar_history_merge JOIN ohlc_repair USING (symbol, bar_ts))
    USING (symbol)
GROUP BY symbol, deliveries, loads
