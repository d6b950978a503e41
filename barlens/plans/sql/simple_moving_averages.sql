SELECT symbol, bar_ts,
       CASE WHEN n >= 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS sma_5,
       CASE WHEN n >= 10 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS sma_10,
       CASE WHEN n >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN n >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN n >= 100 THEN avg(close) OVER (w ROWS 99 PRECEDING) END AS sma_100,
       CASE WHEN n >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS sma_200
FROM numbered_bars
WINDOW w AS (PARTITION BY symbol ORDER BY n)
