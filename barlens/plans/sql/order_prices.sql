SELECT order_id, if(isfinite(limit_price) AND limit_price <> 0, 'LIMIT', 'MARKET') AS order_type,
       if(order_type = 'LIMIT', limit_price, close) AS price, bar_ts, close AS last_close
FROM (SELECT DISTINCT * FROM order_requests) o
ASOF LEFT JOIN numbered_bars b ON o.symbol = b.symbol AND o.placed_at >= b.bar_ts
