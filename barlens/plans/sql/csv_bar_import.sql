WITH headers AS (
    SELECT file_id, fields AS names, ['date', 'open', 'high', 'low', 'close', 'volume'] AS wanted
    FROM file_lines
    WHERE line_no = 1
), cells AS (
    SELECT file_id, symbol, line_no,
           [trim(fields[list_position(names, name)]) FOR name IN wanted] AS cells
    FROM file_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(names)
      AND list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted)
), typed AS (
    SELECT *, [try_cast(cell AS DOUBLE) FOR cell IN cells[2:] IF NOT contains(cell, '_')] AS numbers
    FROM cells
    WHERE regexp_matches(cells[1], '^\d{4}-\d\d-\d\d')
)
SELECT file_id, symbol, try_cast(cells[1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS bar_ts, line_no,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       numbers[5] AS volume
FROM typed
WHERE bar_ts IS NOT NULL AND len([x FOR x IN numbers IF isfinite(x)]) = 5
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, bar_ts)
