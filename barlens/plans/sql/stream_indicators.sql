SELECT symbol, count(*) OVER (PARTITION BY symbol) AS bars, bar_ts, close,
       ema_20, rsi, macd, macd_signal, atr, adx, obv
FROM incremental_indicator_refresh
JOIN average_directional_index USING (symbol, bar_ts)
JOIN macd_lines USING (symbol, bar_ts)
QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol)
