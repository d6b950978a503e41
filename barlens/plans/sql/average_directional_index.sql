WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT symbol, bar_ts, n,
           CASE WHEN n >= 15 AND range_sum <> 0 AND plus_sum + minus_sum <> 0
                THEN 100 * abs(plus_sum - minus_sum) / (plus_sum + minus_sum) END AS dx
    FROM wilder_averages
), walk AS (
    SELECT symbol, bar_ts, n, 0::DOUBLE AS mean_dx FROM inputs WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.bar_ts, b.n,
           CASE WHEN dx IS NULL THEN mean_dx WHEN b.n <= 28 THEN mean_dx + dx / 14
                ELSE (13 * mean_dx + dx) / 14 END
    FROM walk w JOIN inputs b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT symbol, bar_ts, CASE WHEN n >= 28 THEN mean_dx END AS adx FROM walk
