SELECT symbol, bar_ts,
       if(close = 0, 0, (close - coalesce(sma_20, 0)) / close) AS close_sma20_dist,
       if(close = 0, 0, (close - coalesce(sma_50, 0)) / close) AS close_sma50_dist,
       if(close = 0, 0, (close - coalesce(sma_200, 0)) / close) AS close_sma200_dist,
       coalesce(adx, 0) * close_sma50_dist AS trend_confirm
FROM numbered_bars
JOIN simple_moving_averages USING (symbol, bar_ts)
JOIN average_directional_index USING (symbol, bar_ts)
