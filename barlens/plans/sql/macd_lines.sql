WITH RECURSIVE walk AS (
    SELECT symbol, bar_ts, n, 0::DOUBLE AS fast, close / 26 AS slow, 0::DOUBLE AS signal
    FROM numbered_bars
    WHERE n = 1
    UNION ALL
    SELECT symbol, bar_ts, n, fast, slow,
           CASE WHEN n < 26 THEN 0 WHEN n <= 34 THEN signal + (fast - slow) / 9
                ELSE signal + (fast - slow - signal) * 0.2 END
    FROM (
        SELECT b.symbol, b.bar_ts, b.n, w.signal,
               CASE WHEN b.n < 15 THEN 0 WHEN b.n <= 26 THEN w.fast + close / 12
                    ELSE w.fast + (close - w.fast) * 2 / 13 END AS fast,
               if(b.n <= 26, w.slow + close / 26, w.slow + (close - w.slow) * 2 / 27) AS slow
        FROM walk w JOIN numbered_bars b ON b.symbol = w.symbol AND b.n = w.n + 1
    )
)
SELECT symbol, bar_ts, CASE WHEN n >= 34 THEN fast - slow END AS macd,
       CASE WHEN n >= 34 THEN signal END AS macd_signal, macd - macd_signal AS macd_hist
FROM walk
