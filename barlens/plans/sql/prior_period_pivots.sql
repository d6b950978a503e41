WITH periods AS (
    SELECT symbol, timeframe, date_trunc(timeframe, bar_ts)::DATE AS period_start,
           max(high) AS high, min(low) AS low, arg_max(close, n) AS close
    FROM (SELECT *, unnest(['day', 'week']) AS timeframe FROM numbered_bars)
    GROUP BY ALL
)
SELECT p.symbol, p.timeframe, p.period_start, q.period_start AS based_on,
       (q.high + q.low + q.close) / 3 AS pivot_point,
       2 * pivot_point - q.high AS support1, 2 * pivot_point - q.low AS resistance1,
       pivot_point - (q.high - q.low) AS support2, pivot_point + (q.high - q.low) AS resistance2
FROM periods p
ASOF LEFT JOIN periods q
  ON p.symbol = q.symbol AND p.timeframe = q.timeframe AND p.period_start > q.period_start
