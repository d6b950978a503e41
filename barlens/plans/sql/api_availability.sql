WITH checks AS (
    SELECT account_id, coalesce(http_status < 400, false) AS good,
           row_number() OVER (PARTITION BY account_id, endpoint ORDER BY probed_at DESC, probe_id DESC) AS age
    FROM (SELECT DISTINCT * FROM api_probes)
    WHERE endpoint IN ('price_api', 'news_api')
)
SELECT account_id, count(good) AS probes, count(*) FILTER (good) AS good_probes,
       good_probes / nullif(probes, 0) AS availability, count(*) FILTER (good AND age = 1) / 2 AS api_status
FROM trading_accounts LEFT JOIN checks USING (account_id)
GROUP BY account_id
