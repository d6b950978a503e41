"""Input readers shared across plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.ml.dataset import TrainingSet
from barlens.operators.sentiment import build_cache_history
from barlens.operators.skew import broadcast_if_small
from barlens.sources.tables import read_table


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price bars without their load timestamp."""
    return read_table(spark, data_dir, "price_bars").drop("loaded_at")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lexicon, with a broadcast hint if it is small enough."""
    return broadcast_if_small(read_table(spark, data_dir, "word_lexicon"))


def read_news(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the news fetches and the lexicon."""
    return read_table(spark, data_dir, "news_fetches"), read_lexicon(spark, data_dir)


def read_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market sentiment history from the news fetches."""
    return build_cache_history(*read_news(spark, data_dir))


def read_training_set(
    spark: SparkSession, data_dir: str, store: str, sentiment: DataFrame | None = None
) -> TrainingSet:
    """Build the default training set under ``store``, reusing ``sentiment`` if provided."""
    sentiment = read_sentiment(spark, data_dir) if sentiment is None else sentiment
    return TrainingSet.from_bars(
        read_bars(spark, data_dir), sentiment, f"{store}/training_set"
    )
