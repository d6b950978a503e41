SELECT symbol, bar_ts, open, greatest(b.high, open, close) AS high, least(b.low, open, close) AS low,
       close, volume, b.high < greatest(open, close) OR b.low > least(open, close) AS repaired
FROM numbered_bars b
