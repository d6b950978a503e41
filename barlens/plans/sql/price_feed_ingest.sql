SELECT * EXCLUDE (n) FROM response_bars QUALIFY n = max(n) OVER (PARTITION BY symbol, bar_ts)
