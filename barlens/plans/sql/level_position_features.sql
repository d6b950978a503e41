WITH levels AS (
    SELECT symbol, coalesce(composite_support, 0) AS s, coalesce(composite_resistance, 0) AS r
    FROM composite_levels
)
SELECT symbol, bar_ts, s AS composite_support, r AS composite_resistance,
       coalesce((close - s) / nullif((r - s) + 1e-6, 0), 0) AS sr_position,
       if(close = 0, 0, (close - s) / close) AS dist_to_support,
       if(close = 0, 0, (r - close) / close) AS dist_to_resistance
FROM numbered_bars JOIN levels USING (symbol)
