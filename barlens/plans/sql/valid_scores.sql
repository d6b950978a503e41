-- Each score with proper probabilities once, with its call to buy (1), sell (-1) or hold (0).
SELECT DISTINCT *, CASE WHEN probs[-1] > 0.75 THEN 1 WHEN probs[1] > 0.75 THEN -1 ELSE 0 END AS direction
FROM model_scores
WHERE len(probs) IN (2, 3) AND len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = len(probs)
