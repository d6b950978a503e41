-- The articles of the usable searches, numbered by their place in the list.
SELECT * EXCLUDE (articles), generate_subscripts(articles, 1)::INT AS article_no,
       unnest(articles, recursive := true)
FROM news_searches
