WITH entries AS (
    SELECT *, price * (1 - 0.5 * u * side) AS stop_loss, price * (1 + u * side) AS take_profit
    FROM (SELECT *, unnest(['wide', 'tight']) AS bracket, unnest([1, 0.01]::DOUBLE[]) AS u FROM usable_trades)
), paths AS (
    SELECT entry_id, bracket, bar_ts, close,
           if(side > 0, low <= stop_loss, high >= stop_loss) AS stops,
           if(side > 0, high >= take_profit, low <= take_profit) AS wins,
           100 * side * (1 - if(side > 0, low, high) / price) AS loss
    FROM entries JOIN bar_history_merge USING (symbol)
    WHERE bar_ts > traded_at
), ended AS (
    SELECT *, min(bar_ts) FILTER (stops OR wins) OVER (PARTITION BY entry_id, bracket) AS exit_ts FROM paths
), followed AS (
    SELECT entry_id, bracket, exit_ts, bool_or(stops) AS stopped, count(*) AS bars,
           arg_max(close, bar_ts) AS last_close, max(loss) AS loss
    FROM ended
    WHERE exit_ts IS NULL OR bar_ts <= exit_ts
    GROUP BY ALL
)
SELECT entry_id, bracket, account_id, stop_loss, take_profit,
       CASE WHEN stopped THEN 'stop' WHEN exit_ts IS NULL THEN 'open' ELSE 'target' END AS outcome, exit_ts,
       CASE outcome WHEN 'stop' THEN stop_loss WHEN 'target' THEN take_profit
            ELSE coalesce(last_close, price) END AS exit_price,
       coalesce(bars, 0) AS bars_held, 100 * side * (exit_price / price - 1) AS profit,
       least(greatest(coalesce(loss, 0), 0), 50 * u) AS drawdown
FROM entries LEFT JOIN followed USING (entry_id, bracket)
