SELECT DISTINCT entry_id, traded_at::DATE AS trade_day, account_id, trade_id, traded_at, symbol, action,
       quantity, CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(profit) THEN profit END AS profit,
       CASE WHEN isfinite(drawdown) THEN drawdown END AS drawdown
FROM trade_history
