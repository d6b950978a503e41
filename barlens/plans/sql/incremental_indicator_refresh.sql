SELECT symbol, bar_ts, close, ema_20, ema_200, rsi, atr, obv
FROM numbered_bars
JOIN exponential_moving_averages USING (symbol, bar_ts)
JOIN relative_strength_index USING (symbol, bar_ts)
JOIN average_true_range USING (symbol, bar_ts)
JOIN on_balance_volume USING (symbol, bar_ts)
