-- Every line of every CSV file, split into unquoted fields.
WITH lines AS (
    SELECT file_id, symbol, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT DISTINCT *, regexp_split_to_array(coalesce(content, ''), '\r?\n') AS lines
          FROM price_files)
)
SELECT file_id, symbol, line_no::INT AS line_no,
       [regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM lines
