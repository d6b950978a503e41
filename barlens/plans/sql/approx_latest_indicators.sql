SELECT symbol, bar_ts, close, ema_20, ema_200, atr, rsi, adx
FROM incremental_indicator_refresh JOIN average_directional_index USING (symbol, bar_ts)
QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol)
