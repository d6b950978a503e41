"""News articles and sentiment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barlens.jobs.news import NewsArchive, SentimentCache
from barlens.operators import articles, sentiment, tone_rules
from barlens.operators.bars import distinct_bar_keys
from barlens.plans.inputs import read_bars, read_news, read_sentiment
from barlens.sources.loads import new_loads
from barlens.sources.tables import has_table, read_table
from barlens.sources.workspace import resolve_store_dir


def market_sentiment(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    keywords: Sequence[str] = (),
    cache_hours: int = sentiment.CACHE_HOURS,
) -> DataFrame:
    """Compute market sentiment for each news run, caching values for six hours by default.

    All searches are included unless ``keywords`` is provided.
    """
    fetches, lexicon = read_news(spark, data_dir)
    cache = SentimentCache(
        spark, resolve_store_dir(spark, store), keywords, cache_hours
    )
    cache.update(fetches, lexicon)
    return sentiment.compute_run_statuses(fetches, cache.history.read(), cache_hours)


def sentiment_archive_fallback(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    keywords: Sequence[str] = sentiment.MARKET_KEYWORDS,
    lifetimes: Sequence[int] = (sentiment.CACHE_HOURS, 0),
) -> DataFrame:
    """Compute market sentiment for ``keywords``, falling back to the day's archive if a run fails.

    Returns one row per run and cache TTL. ``lifetimes`` lists TTLs in hours; 0 disables caching.
    """
    if not keywords or not lifetimes:
        raise ValueError("give at least one keyword and one lifetime")
    store, (fetches, lexicon) = resolve_store_dir(spark, store), read_news(
        spark, data_dir
    )

    def compute_run_sentiment(cache_hours: int) -> DataFrame:
        cache = SentimentCache(
            spark, f"{store}/cache_{cache_hours}h", keywords, cache_hours
        )
        cache.update(fetches, lexicon)
        statuses = sentiment.compute_run_statuses(
            fetches, cache.history.read(), cache_hours
        )
        archive = cache.archive.searches.read()
        run_sentiment = sentiment.with_archive_fallback(
            statuses, archive, lexicon, keywords
        )
        return run_sentiment.selectExpr(f"{cache_hours} AS cache_hours", "*")

    return reduce(DataFrame.union, map(compute_run_sentiment, lifetimes))


def news_article_archive(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Archive each day's latest articles per keyword and source for offline analysis."""
    store = resolve_store_dir(spark, store)
    archive = NewsArchive(spark, store)
    fetches = read_table(spark, data_dir, "news_fetches")
    for load in new_loads(fetches, f"{store}/progress/news_archive"):
        archive.add(load)
    return archive.articles()


def article_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and lemmatize each description, removing stop words and punctuation."""
    fetches, lexicon = read_news(spark, data_dir)
    return articles.clean_texts(_extract_articles(fetches), lexicon)


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each cleaned description, accounting for boosters and negations."""
    fetches, lexicon = read_news(spark, data_dir)
    return articles.tones(_extract_articles(fetches), lexicon)


def article_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw description's sentiment with idiom, contrast, caps and punctuation rules."""
    fetches, lexicon = read_news(spark, data_dir)
    table_args = (spark, data_dir, "idiom_lexicon")
    idioms = read_table(*table_args) if has_table(*table_args) else None
    return tone_rules.score_with_full_rules(_extract_articles(fetches), lexicon, idioms)


def article_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each article by its recency and the market relevance of its title."""
    weighted = articles.with_weights(
        _extract_articles(read_table(spark, data_dir, "news_fetches"))
    )
    return weighted.select(*articles.ARTICLE_KEY, "recency", "relevance", "weight")


def source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean sentiment of each news search."""
    return sentiment.compute_search_sentiment(*read_news(spark, data_dir))


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per run and keyword, weighting all searches equally."""
    return sentiment.compute_keyword_sentiment(source_sentiment(spark, data_dir))


def bar_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the unexpired market sentiment available at its close."""
    bar_keys = distinct_bar_keys(read_bars(spark, data_dir))
    return sentiment.with_sentiment_as_of(bar_keys, read_sentiment(spark, data_dir))


def _extract_articles(fetches: DataFrame) -> DataFrame:
    return articles.explode_articles(articles.valid_searches(fetches))
