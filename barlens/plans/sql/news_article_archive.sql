SELECT keyword, source, run_at::DATE AS fetch_day, article_no, fetch_id, title, description, published_at
FROM news_articles
QUALIFY rank() OVER (PARTITION BY keyword, source, fetch_day ORDER BY run_at DESC, fetch_id DESC) = 1
