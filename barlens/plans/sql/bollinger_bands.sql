WITH moments AS (
    SELECT symbol, bar_ts, CASE WHEN n >= 20 THEN avg(close) OVER w END AS mean,
           stddev_pop(close) OVER w AS deviation
    FROM numbered_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
)
SELECT symbol, bar_ts, mean + 2 * deviation AS bb_upper, mean AS bb_middle,
       mean - 2 * deviation AS bb_lower, (bb_upper - bb_lower) / nullif(mean, 0) AS bb_width
FROM moments
