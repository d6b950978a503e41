WITH settled AS (
    SELECT model_id, probs[-1] AS score, outcome FROM valid_scores WHERE outcome IN (0, 1)
), counts AS (
    SELECT model_id, threshold,
           count(*) FILTER (score >= threshold AND outcome = 1) AS tp,
           count(*) FILTER (score >= threshold AND outcome = 0) AS fp,
           count(*) FILTER (score < threshold AND outcome = 1) AS fn,
           count(*) FILTER (score < threshold AND outcome = 0) AS tn
    FROM settled JOIN (SELECT DISTINCT model_id, unnest([score, 0.5]) AS threshold FROM settled) USING (model_id)
    GROUP BY ALL
), rates AS (
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision,
           if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM counts
)
SELECT *, max(f1) FILTER (threshold = 0.5) OVER (PARTITION BY model_id) AS default_f1,
       (f1 < 0.75)::DOUBLE AS model_drift
FROM rates
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold = 0.5 DESC, threshold DESC) = 1
