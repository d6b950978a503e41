SELECT model_id, direction, count(*) AS calls, count(future_return) AS settled,
       count(future_return) FILTER (target_multiclass = direction + 1) AS hits,
       hits / nullif(settled, 0) AS hit_rate, avg(future_return) AS mean_return
FROM valid_scores s ASOF LEFT JOIN forward_targets t ON s.symbol = t.symbol AND s.scored_at >= t.bar_ts
GROUP BY model_id, direction
