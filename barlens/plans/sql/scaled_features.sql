WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (target, target_multiclass) FROM training_set)
    ON COLUMNS(* EXCLUDE (symbol, bar_ts, split)) INTO NAME feature VALUE x
), moments AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
)
PIVOT (SELECT symbol, bar_ts, split, feature, (x - mean) / deviation AS z FROM cells JOIN moments USING (feature))
ON feature IN ('rsi', 'macd', 'macd_signal', 'atr', 'obv', 'sma_20', 'sma_50', 'bb_width', 'adx', 'mom', 'sentiment')
USING first(z)
