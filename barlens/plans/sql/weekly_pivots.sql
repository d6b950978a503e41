SELECT b.symbol, bar_ts,
       CASE WHEN n + recency - 1 >= 5 THEN (w.high + w.low + w.close) / 3 END AS weekly_pivot,
       2 * weekly_pivot - w.high AS weekly_s1, 2 * weekly_pivot - w.low AS weekly_r1
FROM numbered_bars b
JOIN weekly_ohlc w
  ON w.symbol = b.symbol AND iso_year = isoyear(bar_ts) AND iso_week = weekofyear(bar_ts)
