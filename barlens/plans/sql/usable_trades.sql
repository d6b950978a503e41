-- Each buy (side 1) and sell (side -1) with a symbol and a positive price, once.
SELECT DISTINCT entry_id, account_id, symbol, traded_at, quantity, price, if(action = 'BUY', 1, -1) AS side
FROM trade_history
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND action IN ('BUY', 'SELL')
