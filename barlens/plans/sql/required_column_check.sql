SELECT file_id, symbol,
       [name FOR name IN ['open', 'high', 'low', 'close', 'volume']
        IF NOT list_contains(fields, name)] AS missing,
       len(missing) = 0 AS usable, list_contains(fields, 'date') AS has_date
FROM file_lines
WHERE line_no = 1
