WITH latest AS (
    SELECT *, coalesce((SELECT arg_max(sentiment, computed_at) FROM cached_sentiments), 0) AS sentiment
    FROM valid_scores
    QUALIFY row_number() OVER (PARTITION BY model_id, symbol ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT account_id, symbol, score_id,
       direction::DOUBLE * if(volatility > 0.02, 0.8, 1) * if(direction * trend > 0, 1.2, 1)
           * if(direction * sentiment > 0.2, 1.1, 1) * if(model_drift > 0.5, 0.7, 1) AS signal,
       CASE direction WHEN 1 THEN probs[-1] WHEN -1 THEN probs[1] ELSE 0 END AS confidence,
       greatest(trunc(coalesce(max_position_size, 1) * abs(signal) * confidence), 1)::BIGINT AS quantity,
       close AS current_price, close * (1 - 0.5 * signal) AS stop_loss, close * (1 + signal) AS take_profit,
       volatility, trend, sentiment, coalesce(model_drift, 0) AS model_drift
FROM trading_accounts
JOIN latest USING (model_id)
LEFT JOIN market_state USING (symbol)
LEFT JOIN model_evaluation USING (model_id)
