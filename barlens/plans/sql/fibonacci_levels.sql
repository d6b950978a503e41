SELECT symbol, bar_ts,
       CASE WHEN n >= 20 THEN max(high) OVER w END AS highest_high,
       CASE WHEN n >= 20 THEN min(low) OVER w END AS lowest_low,
       highest_high - 0.382 * (highest_high - lowest_low) AS fib_382,
       highest_high - 0.5 * (highest_high - lowest_low) AS fib_500,
       highest_high - 0.618 * (highest_high - lowest_low) AS fib_618
FROM numbered_bars
WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
