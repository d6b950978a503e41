"""What three of the plans return, restated in DuckDB's SQL over a table ``documents``.

These take the plain way, such as comparing all pairs, so they suit small tables only.
"""

from barlens.llm.quality import STOP_WORDS

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
    min(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 3, 1)),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM lowered WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY a, b
), links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS place,
        unnest(list_transform(generate_series(1, len(words) - 2),
            lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
    FROM parts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(list_filter(words, lambda w: list_contains({sorted(STOP_WORDS)}, lower(w)))) AS n_stop,
        len(list_filter(words, lambda w: NOT regexp_matches(w, '\pL'))) AS n_letterless,
        len(list_filter(lines,
            lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]'))) AS n_bullets,
        len(list_filter(lines,
            lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS n_ellipses
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
            THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 5 * n_letterless > n_words THEN 'letterless_words' END,
        CASE WHEN n_words = 0 OR 50 * n_stop < n_words THEN 'stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_lines' END) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
"""
