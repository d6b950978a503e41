SELECT symbol, bar_ts, rsi * mom AS rsi_mom, obv * rsi AS obv_rsi, bb_width * atr AS bb_width_atr,
       mom / (atr + 1e-6) AS norm_momentum
FROM indicator_table
