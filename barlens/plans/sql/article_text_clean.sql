WITH pieces AS (
    SELECT fetch_id, article_no, generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g') AS word
    FROM (SELECT *, regexp_split_to_array(lower(description), '[\s\pZ\x{0b}\x{85}]+') AS pieces
          FROM news_articles
          WHERE description <> '')
)
SELECT fetch_id, article_no,
       coalesce(list(coalesce(lemma, word) ORDER BY place)
                    FILTER (regexp_full_match(word, '[\pL\pN]+') AND is_stop IS NOT TRUE), []) AS tokens,
       coalesce(list_aggregate(tokens, 'string_agg', ' '), '') AS clean_text
FROM pieces LEFT JOIN word_lexicon USING (word)
GROUP BY fetch_id, article_no
