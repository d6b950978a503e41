-- The 14-bar smoothed gains, losses, ranges and directional moves, one bar at a time.
WITH RECURSIVE moves AS (
    SELECT symbol, bar_ts, n, close, close - lag(close) OVER w AS change,
           high - lag(high) OVER w AS up, lag(low) OVER w - low AS down,
           if(n > 1, greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)), 0)
               AS true_range
    FROM numbered_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY n)
), inputs AS MATERIALIZED (
    SELECT *, greatest(change, 0) AS rise, greatest(-change, 0) AS fall,
           if(up > down AND up > 0, up, 0) AS plus_move, if(down > up AND down > 0, down, 0) AS minus_move
    FROM moves
), walk AS (
    SELECT symbol, bar_ts, n, close, 0::DOUBLE AS gain, 0::DOUBLE AS loss, 0::DOUBLE AS mean_range,
           0::DOUBLE AS plus_sum, 0::DOUBLE AS minus_sum, 0::DOUBLE AS range_sum
    FROM inputs
    WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.bar_ts, b.n, b.close,
           if(b.n <= 15, gain + rise / 14, (13 * gain + rise) / 14),
           if(b.n <= 15, loss + fall / 14, (13 * loss + fall) / 14),
           if(b.n <= 15, mean_range + true_range / 14, (13 * mean_range + true_range) / 14),
           plus_sum - if(b.n >= 15, plus_sum / 14, 0) + plus_move,
           minus_sum - if(b.n >= 15, minus_sum / 14, 0) + minus_move,
           range_sum - if(b.n >= 15, range_sum / 14, 0) + true_range
    FROM walk w JOIN inputs b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT * FROM walk
