SELECT symbol, bar_ts,
       lead(close, 5) OVER (PARTITION BY symbol ORDER BY n) / nullif(close, 0) - 1 AS future_return,
       if(future_return > 0.005, 1, 0) AS target,
       CASE WHEN future_return > 0.005 THEN 2 WHEN future_return < -0.005 THEN 0 ELSE 1 END
           AS target_multiclass
FROM numbered_bars
