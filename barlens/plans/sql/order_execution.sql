SELECT order_id, account_id,
       concat_ws('_', 'trade', floor(epoch(placed_at))::BIGINT, symbol, action) AS trade_id,
       placed_at AS traded_at, symbol, action, filled AS quantity, order_type, price
FROM judged_orders JOIN order_prices USING (order_id)
WHERE decision = 'accepted' AND NOT is_replay
