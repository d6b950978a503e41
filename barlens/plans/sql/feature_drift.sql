WITH cells AS (
    UNPIVOT (SELECT * FROM scaled_features) ON COLUMNS(* EXCLUDE (symbol, bar_ts, split)) INTO NAME feature VALUE z
), bins AS (
    SELECT feature, least(greatest(round(2 * z), -4), 4) AS bin,
           count(*) FILTER (split = 'train') + 0.5 AS earlier, count(*) FILTER (split = 'test') + 0.5 AS later
    FROM cells
    GROUP BY ALL
), shares AS (
    SELECT feature, earlier / sum(earlier) OVER w AS p, later / sum(later) OVER w AS q
    FROM bins
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, sum((q - p) * ln(q / p)) AS shift, shift > 0.1 AS drifted FROM shares GROUP BY feature
