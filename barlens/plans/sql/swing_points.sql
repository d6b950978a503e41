SELECT symbol, bar_ts,
       if(high > lag(high, 2) OVER w AND high > lag(high) OVER w
          AND high > lead(high) OVER w AND high > lead(high, 2) OVER w, high, 0) AS swing_high,
       if(low < lag(low, 2) OVER w AND low < lag(low) OVER w
          AND low < lead(low) OVER w AND low < lead(low, 2) OVER w, low, 0) AS swing_low
FROM numbered_bars
WINDOW w AS (PARTITION BY symbol ORDER BY n)
