SELECT symbol, bar_ts,
       sum(if(high > low, volume * ((close - low) - (high - close)) / (high - low), 0))
           OVER (PARTITION BY symbol ORDER BY n) AS ad
FROM numbered_bars
