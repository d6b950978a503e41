-- Real orders and replayed model calls, told apart by is_replay, pass the rules one at a time.
WITH RECURSIVE requests AS (
    SELECT DISTINCT false AS is_replay, order_id, account_id, placed_at, symbol, action, quantity,
           health_reading, coalesce(max_position_size, 1) AS max_size, coalesce(max_trades_per_day, 5) AS max_trades
    FROM order_requests LEFT JOIN trading_accounts USING (account_id)
    UNION ALL
    SELECT true, score_id, model_id, scored_at, symbol, if(direction = 1, 'BUY', 'SELL'), 1, NULL, 1, 5
    FROM valid_scores
    WHERE direction <> 0
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY is_replay, account_id ORDER BY placed_at, order_id) AS n
    FROM requests
), walk AS (
    SELECT DISTINCT is_replay, account_id, 0::BIGINT AS n, '' AS decision, 0::BIGINT AS change,
           0::BIGINT AS held, []::STRUCT(symbol VARCHAR, placed_at TIMESTAMP, change BIGINT)[] AS trades
    FROM queue
    UNION ALL
    SELECT is_replay, account_id, n, decision, change, held + change,
           if(change = 0, trades, list_append(trades, struct_pack(symbol, placed_at, change)))
    FROM (
        SELECT *,
               CASE WHEN (symbol IS NOT NULL AND action IN ('BUY', 'SELL') AND quantity >= 1) IS NOT TRUE
                        THEN 'invalid'
                    WHEN today >= max_trades THEN 'daily_limit'
                    WHEN health_reading < 0.65 THEN 'circuit_breaker'
                    WHEN action = 'BUY' AND held >= max_size THEN 'position_limit'
                    WHEN placed_at < trades[-1].placed_at + INTERVAL 300 SECOND THEN 'cool_down'
                    ELSE 'accepted' END AS decision,
               CASE WHEN decision <> 'accepted' THEN 0 WHEN action = 'SELL' THEN -quantity
                    ELSE least(quantity, max_size - held) END AS change
        FROM (
            SELECT q.*, w.trades,
                   coalesce(list_sum([t.change FOR t IN w.trades IF t.symbol = q.symbol]), 0)::BIGINT AS held,
                   len([t FOR t IN w.trades IF t.placed_at::DATE = q.placed_at::DATE]) AS today
            FROM walk w
            JOIN queue q ON q.is_replay = w.is_replay AND q.account_id = w.account_id AND q.n = w.n + 1
        )
    )
)
SELECT is_replay, order_id, account_id, placed_at, symbol, action, decision, abs(change) AS filled,
       CASE WHEN decision <> 'invalid' THEN held END AS position_after
FROM walk JOIN queue USING (is_replay, account_id, n)
