SELECT symbol, bar_ts, (isodow(bar_ts) - 1)::INT AS day_of_week, hour(bar_ts)::INT AS hour_of_day,
       (day_of_week = 0)::INT AS day_0, (day_of_week = 1)::INT AS day_1, (day_of_week = 2)::INT AS day_2,
       (day_of_week = 3)::INT AS day_3, (day_of_week = 4)::INT AS day_4
FROM numbered_bars
