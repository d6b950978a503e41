-- Classification metrics per model and day, and per model with a null day.
WITH counts AS (
    SELECT model_id, score_day,
           count(*) FILTER (says_up AND outcome = 1) AS tp, count(*) FILTER (says_up AND outcome = 0) AS fp,
           count(*) FILTER (NOT says_up AND outcome = 1) AS fn,
           count(*) FILTER (NOT says_up AND outcome = 0) AS tn
    FROM (SELECT *, scored_at::DATE AS score_day, probs[-1] >= 0.5 AS says_up FROM valid_scores)
    WHERE outcome IN (0, 1)
    GROUP BY GROUPING SETS ((model_id), (model_id, score_day))
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision,
       if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       (f1 < 0.75)::DOUBLE AS model_drift
FROM counts
