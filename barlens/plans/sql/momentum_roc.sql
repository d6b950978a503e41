SELECT symbol, bar_ts, close - past AS mom, if(past = 0, 0, (close / past - 1) * 100) AS roc
FROM (SELECT *, lag(close, 10) OVER (PARTITION BY symbol ORDER BY n) AS past FROM numbered_bars)
