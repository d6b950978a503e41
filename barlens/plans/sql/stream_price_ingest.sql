SELECT * FROM price_feed_ingest
