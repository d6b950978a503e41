SELECT symbol, bar_ts, recency::INT AS recency, open, high, low, close, volume
FROM numbered_bars
WHERE recency <= 30
