"""Maintain the current sentiment of each keyword from a stream of news searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barlens.functions.times import hours_interval, timestamp_literal
from barlens.operators import sentiment
from barlens.operators.latest import latest_per_key
from barlens.sources.stored import Table


class KeywordCache:
    """Caches each keyword's latest sentiment, with a TTL checked against the latest ``run_at``.

    Only unexpired searches are scored and retained, which limits the state to a few hours of news.
    """

    def __init__(self, spark: SparkSession, store: str, lexicon_df: DataFrame) -> None:
        self.lexicon = lexicon_df
        self.clock = Table(spark, f"{store}/news_clock", "run_at timestamp_ntz")
        self.searches = Table(
            spark,
            f"{store}/recent_searches",
            "fetch_id bigint, run_at timestamp_ntz, keyword string, sentiment double",
        )
        self.tones = Table(
            spark,
            f"{store}/keyword_tones",
            """keyword string, run_at timestamp_ntz, expires_at timestamp_ntz, searches int,
                sentiment double""",
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        run_times_df = batch_df.select("run_at").union(self.clock.read())
        max_run_at = (
            self.clock.replace(run_times_df.agg(F.max("run_at").alias("run_at")))
            .first()
            .run_at
        )
        if max_run_at is None:
            return
        expires_at = col("run_at") + hours_interval(sentiment.CACHE_HOURS)
        is_unexpired = expires_at > timestamp_literal(max_run_at)
        retained_df = self.searches.read().filter(is_unexpired)
        new_df = sentiment.compute_search_sentiment(
            batch_df.filter(is_unexpired), self.lexicon
        ).select(*retained_df.columns)
        searches_df = self.searches.replace(
            new_df.union(retained_df).dropDuplicates(["fetch_id"])
        )
        latest_df = latest_per_key(
            sentiment.compute_keyword_sentiment(searches_df), ["keyword"], ["run_at"]
        )
        self.tones.replace(latest_df.withColumn("expires_at", expires_at))
