SELECT model_id, least(floor(probs[-1] * 10), 9)::INT AS bin, count(*) AS scores,
       avg(probs[-1]) AS mean_prob, avg(outcome) AS up_rate,
       avg((probs[-1] - outcome) ** 2) AS brier_score
FROM valid_scores
WHERE outcome IN (0, 1)
GROUP BY ALL
