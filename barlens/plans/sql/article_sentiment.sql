WITH words AS (
    SELECT fetch_id, article_no, place, CASE WHEN isfinite(valence) THEN nullif(valence, 0) END AS v0,
           if(v0 IS NULL AND isfinite(boost), boost, 0) AS push,
           if(v0 IS NULL AND negates, -0.74, 1)::DOUBLE AS turn
    FROM (SELECT *, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM article_text_clean)
    LEFT JOIN word_lexicon USING (word)
), valued AS (
    SELECT fetch_id, article_no,
           (v0 + if(v0 < 0, -1, 1) * lag(push, 1, 0) OVER w) * lag(turn, 1, 1) OVER w AS v1,
           (v1 + if(v1 < 0, -0.95, 0.95) * lag(push, 2, 0) OVER w) * lag(turn, 2, 1) OVER w AS v2,
           (v2 + if(v2 < 0, -0.9, 0.9) * lag(push, 3, 0) OVER w) * lag(turn, 3, 1) OVER w AS v3
    FROM words
    WINDOW w AS (PARTITION BY fetch_id, article_no ORDER BY place)
)
SELECT fetch_id, article_no, count(v3)::INT AS scored_words,
       coalesce(sum(v3) / sqrt(sum(v3) * sum(v3) + 15), 0) AS compound
FROM article_text_clean LEFT JOIN valued USING (fetch_id, article_no)
GROUP BY fetch_id, article_no
