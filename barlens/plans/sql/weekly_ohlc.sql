SELECT symbol, isoyear(bar_ts)::INT AS iso_year, weekofyear(bar_ts)::INT AS iso_week,
       max(high) AS high, min(low) AS low, arg_max(close, n) AS close, count(*) AS bars
FROM numbered_bars
GROUP BY ALL
