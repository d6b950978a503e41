SELECT symbol, bar_ts, split, rsi, macd, macd_signal, atr, obv, sma_20, sma_50, bb_width, adx, mom,
       sentiment, target, target_multiclass
FROM split_labels
JOIN indicator_table USING (symbol, bar_ts)
JOIN bar_sentiment USING (symbol, bar_ts)
