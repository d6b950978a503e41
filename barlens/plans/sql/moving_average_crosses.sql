SELECT symbol, bar_ts,
       if(sma_10 - sma_20 > 1e-9 * abs(sma_20), 1, -1) AS sma_cross,
       if(ema_10 - ema_20 > 1e-9 * abs(ema_20), 1, -1) AS ema_cross
FROM simple_moving_averages JOIN exponential_moving_averages USING (symbol, bar_ts)
