WITH parts AS (
    SELECT account_id, api_status,
           (SELECT coalesce(avg(x), 0.5)
            FROM (SELECT unnest([freshness, completeness, error_score]) AS x FROM feed_quality)) AS data_quality,
           if(f1 IS NULL, 0.5, least(f1 / 0.75, 1)) AS model_performance, score AS trading_performance
    FROM trading_accounts
    JOIN api_availability USING (account_id)
    JOIN trading_performance USING (account_id)
    LEFT JOIN model_evaluation USING (model_id)
)
SELECT *, 0.3 * api_status + 0.2 * data_quality + 0.3 * model_performance + 0.2 * trading_performance
           AS overall_health,
       round(overall_health, 9) < 0.5 AS critical
FROM parts
