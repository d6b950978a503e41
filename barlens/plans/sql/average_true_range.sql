SELECT symbol, bar_ts, CASE WHEN n >= 15 THEN mean_range END AS atr,
       CASE WHEN n >= 15 THEN if(close = 0, 0, 100 * mean_range / close) END AS natr
FROM wilder_averages
