"""Health monitoring for feeds, models and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barlens.jobs.model_build import MetricsLog
from barlens.jobs.monitoring import HealthBoard
from barlens.operators import deliveries, evaluation, feeds, health
from barlens.settings import DEFAULT_RULES, TradingRules
from barlens.sources.responses import with_envelope
from barlens.sources.tables import read_table
from barlens.sources.workspace import pin, resolve_store_dir


def system_health(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a health score per account, based on connectivity, data, model and trading results."""
    metrics = evaluation.evaluate_models(
        read_table(spark, data_dir, "model_scores"), rules
    )
    scores = health.system_health(
        health.with_model_f1(read_table(spark, data_dir, "trading_accounts"), metrics),
        read_table(spark, data_dir, "api_probes"),
        feed_quality(spark, data_dir),
        read_table(spark, data_dir, "trade_history"),
        rules,
    )
    return HealthBoard(spark, resolve_store_dir(spark, store)).publish(scores)


def model_evaluation(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    threshold: float = evaluation.DECISION_THRESHOLD,
) -> DataFrame:
    """Log and return each model's confusion matrix, quality metrics and drift flag for today."""
    scores = read_table(spark, data_dir, "model_scores")
    metrics = evaluation.evaluate_models(scores, rules, threshold)
    logged_metrics = MetricsLog(spark, resolve_store_dir(spark, store)).record(
        metrics, threshold=threshold
    )
    return logged_metrics.select("model_id", *evaluation.METRICS)


def decision_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find and save each model's F1-optimal threshold, and flag drift at that threshold."""
    tuned = pin(
        evaluation.tune_thresholds(read_table(spark, data_dir, "model_scores"), rules)
    )
    log = MetricsLog(spark, f"{resolve_store_dir(spark, store)}/tuned_thresholds")
    log.record(tuned, threshold=col("threshold"))
    return tuned


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed up-move rate, in ten bins."""
    return evaluation.calibration_curve(read_table(spark, data_dir, "model_scores"))


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's cached snapshot for freshness and completeness as of the latest fetch."""
    fetches = read_table(spark, data_dir, "price_fetches")
    as_of = fetches.agg(F.max("fetched_at")).scalar()
    return health.feed_quality(feeds.snapshots(with_envelope(fetches)), as_of)


def api_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and overall availability of the price and news APIs for each account."""
    accounts = read_table(spark, data_dir, "trading_accounts")
    return health.api_availability(accounts, read_table(spark, data_dir, "api_probes"))


def trading_performance(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Score each account's trade history by mean profit and maximum drawdown."""
    accounts = read_table(spark, data_dir, "trading_accounts")
    return health.trading_performance(
        accounts, read_table(spark, data_dir, "trade_history"), rules
    )


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distinct symbol count and bar delivery lag using sketches."""
    return deliveries.approximate_lag(read_table(spark, data_dir, "price_bars"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and invalid deliveries, and corrected and suspect bars, per symbol."""
    return deliveries.quality_report(read_table(spark, data_dir, "price_bars"))
