-- Each news search that succeeded and found articles, once.
SELECT DISTINCT ON (fetch_id) * FROM news_fetches WHERE http_status < 400 AND len(articles) > 0
