SELECT symbol, bar_ts, (high + low + close) / 3 AS pivot_point,
       2 * pivot_point - high AS support1, 2 * pivot_point - low AS resistance1,
       pivot_point - (high - low) AS support2, pivot_point + (high - low) AS resistance2
FROM numbered_bars
