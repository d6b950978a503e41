SELECT * FROM trade_signals
