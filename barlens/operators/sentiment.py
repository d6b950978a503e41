"""Aggregate article sentiment scores into a single cached, market-wide sentiment.

The cache is refreshed at most once per TTL, which is a whole number of hours. Its history
therefore has at most 24 rows per calendar day regardless of news volume, so it is safe to
broadcast. A TTL of 0 disables the cache, in which case nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, expr, lit, struct

from barlens.functions.formulas import aggregate
from barlens.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    hours_interval,
    timestamp_literal,
)
from barlens.operators import articles
from barlens.operators.skew import join_lookup
from barlens.operators.throttle import throttle_timestamps
from barlens.sources.workspace import pin

# Time to live (TTL) of a cached sentiment value.
CACHE_HOURS = 6
MARKET_KEYWORDS = ("market", "stocks", "finance", "economy")


def compute_search_sentiment(fetches_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Compute the weighted mean score of each search with articles; 0 if none has a description."""
    searches_df = articles.valid_searches(fetches_df)
    weighted_df = articles.with_weights(articles.explode_articles(searches_df))
    aggregates = {
        "scored_articles": "int(count(*))",
        "sentiment": "sum(compound * weight) / sum(weight)",
    }
    means_df = aggregate(
        articles.tones(weighted_df, lexicon_df, keep=["weight"]),
        ["fetch_id"],
        aggregates,
    )
    metadata_df = searches_df.select("fetch_id", "run_at", "keyword", "source")
    return metadata_df.join(means_df, "fetch_id", "left").fillna(0, list(aggregates))


def compute_keyword_sentiment(search_sentiment_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean of ``compute_search_sentiment`` output per run and keyword."""
    aggregates = {"searches": "int(count(*))", "sentiment": "avg(sentiment)"}
    return aggregate(search_sentiment_df, ["run_at", "keyword"], aggregates)


def compute_run_sentiment(keyword_sentiment_df: DataFrame) -> DataFrame:
    """Compute each run's cache entry: the unweighted mean of ``compute_keyword_sentiment``."""
    means_df = aggregate(
        keyword_sentiment_df, ["run_at"], {"sentiment": "avg(sentiment)"}
    )
    return means_df.withColumnRenamed("run_at", "computed_at")


def filter_cache_refresh_fetches(
    fetches_df: DataFrame,
    cached_at: datetime | None = None,
    ttl_hours: int = CACHE_HOURS,
) -> DataFrame:
    """Keep the fetches of runs that find the cache expired and have articles to refresh it.

    The selection does not depend on sentiment scores, so articles from other runs are never scored.
    ``cached_at`` is the timestamp of the existing cache entry, if any.
    """
    if cached_at is not None:
        fetches_df = fetches_df.filter(
            col("run_at") >= timestamp_literal(cached_at) + hours_interval(ttl_hours)
        )
    if not ttl_hours:
        return fetches_df
    runs_df = fetches_df.filter(articles.HAS_ARTICLES).select(
        epoch_micros("run_at").alias("at"), "run_at"
    )
    refresh_runs_df = throttle_timestamps(runs_df, ttl_hours * MICROS_PER_HOUR)
    return fetches_df.join(
        broadcast(refresh_runs_df.select("run_at")), "run_at", "left_semi"
    )


def build_cache_history(fetches_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Build the full history of cache entries, starting from an empty cache."""
    return compute_run_sentiment(
        compute_keyword_sentiment(
            compute_search_sentiment(
                filter_cache_refresh_fetches(fetches_df), lexicon_df
            )
        )
    )


def get_latest_sentiment(history_df: DataFrame) -> float:
    """Return the latest cached sentiment, even if expired, or 0 if the history is empty."""
    [(sentiment,)] = history_df.selectExpr(
        "coalesce(max_by(sentiment, computed_at), 0)"
    ).collect()
    return sentiment


def with_sentiment_as_of(
    df: DataFrame,
    history_df: DataFrame,
    time_col: str = "bar_ts",
    ttl_hours: int = CACHE_HOURS,
) -> DataFrame:
    """Add the cached ``sentiment`` (0 on a miss) and its ``computed_at`` as of each row's time.

    Validity intervals never overlap, so a row is compared only with the few that intersect its day.
    """
    select_exprs = (*df.columns, "coalesce(sentiment, 0) AS sentiment", "computed_at")
    if not ttl_hours:
        return df.join(
            history_df, col(time_col) == col("computed_at"), "left"
        ).selectExpr(*select_exprs)
    expiry = f"computed_at + INTERVAL {ttl_hours:d} HOURS"
    daily_history_df = history_df.selectExpr(
        "computed_at",
        "sentiment",
        f"explode(sequence(date(computed_at), date({expiry}))) AS _day",
    )
    join_condition = expr(
        f"date({time_col}) = _day AND {time_col} >= computed_at AND {time_col} < {expiry}"
    )
    return df.join(broadcast(daily_history_df), join_condition, "left").selectExpr(
        *select_exprs
    )


def compute_run_statuses(
    fetches_df: DataFrame, history_df: DataFrame, ttl_hours: int = CACHE_HOURS
) -> DataFrame:
    """Return each run's sentiment and status: ``fresh``, ``cached`` or ``neutral`` (no news)."""
    status_expr = """CASE
        WHEN computed_at = run_at THEN 'fresh'
        WHEN computed_at < run_at THEN 'cached'
        ELSE 'neutral' END"""
    runs_df = with_sentiment_as_of(
        fetches_df.select("run_at").distinct(), history_df, "run_at", ttl_hours
    )
    return runs_df.selectExpr(
        "run_at", f"{status_expr} AS status", "sentiment", "computed_at"
    )


def with_archive_fallback(
    statuses_df: DataFrame,
    archive_df: DataFrame,
    lexicon_df: DataFrame,
    keywords: Sequence[str],
) -> DataFrame:
    """For neutral runs, fall back to the sentiment of a search archived earlier on the same day.

    Searches are ranked by keyword order, then by source, then latest first. A matched run gets the
    status ``archive`` and the top search's ``fetch_id``. Articles are scored once, however many
    runs use them, but weighted by their age at each run.
    """
    keyword_rank = array_position(lit(list(keywords)), col("keyword"))
    sort_key = struct(keyword_rank, "source", -epoch_micros("run_at"), "fetch_id")
    candidates_df = archive_df.groupBy("run_at").agg(F.min(sort_key).alias("offer"))
    best_fetch_id = (
        "(min(offer) OVER (PARTITION BY date(run_at) ORDER BY run_at)).fetch_id"
    )
    runs_df = pin(
        statuses_df.join(candidates_df, "run_at", "left").selectExpr(
            *statuses_df.columns,
            f"if(status = 'neutral', {best_fetch_id}, NULL) AS fetch_id",
        )
    )
    fallback_runs_df = runs_df.filter("fetch_id IS NOT NULL").select(
        "run_at", "fetch_id"
    )
    articles_df = articles.explode_articles(
        archive_df.join(fallback_runs_df, "fetch_id", "left_semi")
    )
    scores_df = articles.tones(articles_df, lexicon_df, keep=["title", "published_at"])
    weighted_df = articles.with_weights(
        join_lookup(fallback_runs_df, scores_df, "fetch_id", ["run_at"], "inner")
    )
    means_df = aggregate(
        weighted_df, ["run_at"], {"tone": "sum(compound * weight) / sum(weight)"}
    )
    return runs_df.join(means_df, "run_at", "left").selectExpr(
        "run_at",
        "if(fetch_id IS NULL, status, 'archive') AS status",
        "coalesce(tone, sentiment) AS sentiment",
        "if(fetch_id IS NULL, computed_at, run_at) AS computed_at",
        "fetch_id",
    )
