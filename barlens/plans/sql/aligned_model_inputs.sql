WITH latest AS (
    SELECT * FROM feature_table QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol)
), cells AS (
    UNPIVOT latest ON COLUMNS(* EXCLUDE (symbol, bar_ts)) INTO NAME feature VALUE x
)
SELECT model_id, symbol, feature_no, feature, bar_ts, coalesce(x, 0) AS input_value
FROM (SELECT DISTINCT model_id, symbol FROM model_scores)
JOIN (SELECT symbol, bar_ts FROM latest) USING (symbol)
JOIN model_feature_lists USING (model_id)
LEFT JOIN cells USING (symbol, bar_ts, feature)
