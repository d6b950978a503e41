SELECT order_id AS score_id, account_id AS model_id, symbol, action, decision, position_after
FROM judged_orders
WHERE is_replay
