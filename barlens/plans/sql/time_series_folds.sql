WITH train AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER () // 6 AS t FROM split_labels WHERE split = 'train'
), roles AS (
    SELECT *, place <= n - (6 - fold) * t AS fits
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM train)
    WHERE t > 0 AND place <= n - (5 - fold) * t
)
SELECT fold, count(*) FILTER (fits) AS fit_rows, count(*) FILTER (NOT fits) AS validation_rows,
       count(*) FILTER (fits AND target = 1) AS fit_positives,
       count(*) FILTER (NOT fits AND target = 1) AS validation_positives,
       max(bar_ts) FILTER (fits) AS fit_end, min(bar_ts) FILTER (NOT fits) AS validation_start,
       max(bar_ts) FILTER (NOT fits) AS validation_end
FROM roles
GROUP BY fold
