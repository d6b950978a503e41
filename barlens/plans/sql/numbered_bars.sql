-- The current bars, numbered from each symbol's first (n) and from its last (recency).
SELECT symbol, bar_ts, open, high, low, close, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS n,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS recency
FROM bar_history_merge
