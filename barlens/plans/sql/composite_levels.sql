WITH blended AS (
    SELECT symbol, bar_ts, close,
           [support1, fib_618, price_support_1, vol_support] AS s,
           [resistance1, fib_382, price_resistance_1, vol_resistance] AS r,
           0.3 * s[1] + 0.2 * s[2] + 0.3 * coalesce(s[3], s[1]) + 0.2 * s[4] AS composite_support,
           0.3 * r[1] + 0.2 * r[2] + 0.3 * coalesce(r[3], r[1]) + 0.2 * r[4] AS composite_resistance
    FROM numbered_bars
    JOIN pivot_points USING (symbol, bar_ts)
    JOIN fibonacci_levels USING (symbol, bar_ts)
    JOIN swing_price_levels USING (symbol)
    JOIN volume_levels USING (symbol)
    WHERE recency = 1
)
SELECT symbol, bar_ts, close, composite_support, composite_resistance,
       len([x FOR x IN s IF abs(x / composite_support - 1) < 0.005]) / 4 AS support_strength,
       len([x FOR x IN r IF abs(x / composite_resistance - 1) < 0.005]) / 4 AS resistance_strength
FROM blended
