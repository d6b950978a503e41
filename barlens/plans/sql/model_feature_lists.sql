WITH sourced AS (
    SELECT *, try_cast(features_json AS JSON) AS listed,
           CASE WHEN feature_names IS NOT NULL THEN 'model'
                WHEN classifier_features IS NOT NULL THEN 'classifier'
                WHEN json_type(listed) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(listed, '$[*]'))
                    THEN 'file'
                WHEN features_json IS NULL THEN 'default' ELSE 'minimal' END AS origin
    FROM model_registry
), lists AS (
    SELECT model_id, origin,
           CASE origin WHEN 'model' THEN feature_names WHEN 'classifier' THEN classifier_features
                WHEN 'file' THEN json_extract_string(listed, '$[*]')
                WHEN 'minimal' THEN ['rsi', 'macd', 'atr', 'sma_20', 'sma_50']
                ELSE ['rsi', 'macd', 'macd_signal', 'atr', 'obv', 'sma_20', 'sma_50', 'bb_width', 'adx',
                      'mom', 'sentiment'] END AS features
    FROM sourced
)
SELECT model_id, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature, origin
FROM lists
