SELECT symbol, bar_ts, close, if(n = 1, 0, atr / nullif(close, 0)) AS volatility,
       CASE WHEN n = 1 THEN 0
            WHEN adx IS NOT NULL
            THEN if(sma_20 - sma_50 > 1e-9 * abs(sma_50), 1, -1) * least(adx / 30, 1) END AS trend
FROM numbered_bars
JOIN average_true_range USING (symbol, bar_ts)
JOIN average_directional_index USING (symbol, bar_ts)
JOIN simple_moving_averages USING (symbol, bar_ts)
WHERE recency = 1
