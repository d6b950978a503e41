WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT symbol, bar_ts, n, close, avg(close) OVER (PARTITION BY symbol ORDER BY n) AS mean
    FROM numbered_bars
), walk AS (
    SELECT symbol, bar_ts, n, NULL::DOUBLE AS ema_5, NULL::DOUBLE AS ema_10, NULL::DOUBLE AS ema_20,
           NULL::DOUBLE AS ema_50, NULL::DOUBLE AS ema_100, NULL::DOUBLE AS ema_200
    FROM inputs
    WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.bar_ts, b.n,
           if(b.n = 5, mean, ema_5 + (close - ema_5) * 2 / 6),
           if(b.n = 10, mean, ema_10 + (close - ema_10) * 2 / 11),
           if(b.n = 20, mean, ema_20 + (close - ema_20) * 2 / 21),
           if(b.n = 50, mean, ema_50 + (close - ema_50) * 2 / 51),
           if(b.n = 100, mean, ema_100 + (close - ema_100) * 2 / 101),
           if(b.n = 200, mean, ema_200 + (close - ema_200) * 2 / 201)
    FROM walk w JOIN inputs b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT * EXCLUDE (n) FROM walk
