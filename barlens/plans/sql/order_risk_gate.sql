SELECT order_id, account_id, decision, filled, position_after FROM judged_orders WHERE NOT is_replay
