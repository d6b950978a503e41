SELECT symbol, bar_ts,
       sum(volume * coalesce(sign(close - past), 1)) OVER (PARTITION BY symbol ORDER BY n) AS obv
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY n) AS past FROM numbered_bars)
