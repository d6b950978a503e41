WITH entries AS (
    SELECT * FROM usable_trades WHERE quantity > 0
), days AS (
    SELECT traded_at::DATE AS trade_day FROM entries UNION SELECT bar_ts::DATE FROM bar_history_merge
), holdings AS (
    SELECT account_id, symbol, trade_day, count(*) FILTER (traded_at::DATE = trade_day) AS made,
           sum(side * quantity) AS net, -sum(side * quantity * price) AS paid,
           last(price ORDER BY traded_at, entry_id) AS last_price
    FROM entries JOIN days ON traded_at::DATE <= trade_day
    GROUP BY ALL
), totals AS (
    SELECT account_id, trade_day, sum(made)::BIGINT AS trades, sum(paid) AS cash,
           sum(net * coalesce(close, last_price)) AS market_value,
           sum(abs(net * coalesce(close, last_price))) AS exposure, cash + market_value AS equity
    FROM holdings h
    ASOF LEFT JOIN bar_history_merge b ON h.symbol = b.symbol AND trade_day + INTERVAL 1 DAY > bar_ts
    GROUP BY account_id, trade_day
)
SELECT *, equity - lag(equity, 1, 0) OVER by_day AS day_profit,
       greatest(max(equity) OVER by_day, 0) - equity AS drawdown
FROM totals
WINDOW by_day AS (PARTITION BY account_id ORDER BY trade_day)
