SELECT symbol, date_trunc('hour', tick_ts) AS bar_start,
       first(price ORDER BY tick_ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY tick_ts, tick_id) AS close,
       sum(coalesce(quantity, 0))::BIGINT AS volume, count(*) AS ticks
FROM (SELECT DISTINCT * FROM price_ticks)
WHERE isfinite(price) AND received_at <= date_trunc('hour', tick_ts) + INTERVAL 2 HOUR
GROUP BY ALL
