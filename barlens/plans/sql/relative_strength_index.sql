SELECT symbol, bar_ts,
       CASE WHEN n >= 15 THEN if(gain + loss = 0, 0, 100 * gain / (gain + loss)) END AS rsi
FROM wilder_averages
