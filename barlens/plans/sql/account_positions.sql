SELECT account_id, symbol, count(*) AS trades,
       sum(if(action = 'BUY', quantity, 0))::BIGINT AS bought,
       sum(if(action = 'SELL', quantity, 0))::BIGINT AS sold, bought - sold AS net_position,
       max(traded_at) AS last_trade_at, net_position * close AS market_value
FROM order_execution LEFT JOIN (SELECT symbol, close FROM numbered_bars WHERE recency = 1) USING (symbol)
GROUP BY account_id, symbol, close
