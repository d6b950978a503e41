SELECT symbol, bar_ts, open, high, low, close, volume, load_id,
       count(*) OVER (PARTITION BY symbol, bar_ts) AS versions
FROM (SELECT DISTINCT ON (load_id) * FROM price_bars)
WHERE bar_ts IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
QUALIFY load_id = max(load_id) OVER (PARTITION BY symbol, bar_ts)
