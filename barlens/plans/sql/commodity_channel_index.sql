WITH frames AS (
    SELECT symbol, bar_ts, n,
           list((high + low + close) / 3) OVER (PARTITION BY symbol ORDER BY n ROWS 13 PRECEDING) AS prices
    FROM numbered_bars
), moments AS (
    SELECT *, list_avg([abs(price - mean) FOR price IN prices]) AS deviation
    FROM (SELECT *, list_avg(prices) AS mean FROM frames)
)
SELECT symbol, bar_ts,
       CASE WHEN n < 14 THEN NULL WHEN deviation <= 1e-9 * abs(mean) THEN 0
            ELSE (prices[14] - mean) / (0.015 * deviation) END AS cci
FROM moments
