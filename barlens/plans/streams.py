"""Streaming jobs that process all available files in the data directory, then stop.

When rerun with the same ``store``, a job reads only unprocessed files. To run one continuously,
pass its handler to ``barlens.streaming.runner.start`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlens.jobs.indicator_store import IndicatorStore
from barlens.jobs.price_feed import PriceFeed
from barlens.operators import indicators, risk, signals
from barlens.operators.sentiment import get_latest_sentiment
from barlens.operators.studies import BAR_NO
from barlens.plans.inputs import read_bars, read_lexicon, read_sentiment
from barlens.settings import DEFAULT_RULES, TradingRules
from barlens.sources.tables import read_table, stream_table
from barlens.sources.workspace import resolve_store_dir
from barlens.streaming import runner
from barlens.streaming.keywords import KeywordCache
from barlens.streaming.levels import LiveLevels
from barlens.streaming.orders import OrderGate
from barlens.streaming.scores import LiveSignals, ModelDrift
from barlens.streaming.ticks import TickBars


def stream_price_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest streamed price responses as live bars; late responses never overwrite newer ones."""
    store = resolve_store_dir(spark, store)
    feed = PriceFeed(spark, store)
    stream = stream_table(spark, data_dir, "price_fetches")
    runner.run_available_now(
        stream, lambda batch, _: feed.ingest(batch), f"{store}/progress/prices"
    )
    return feed.live_bars()


def stream_tick_bars(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate a tick stream into hourly bars, accepting ticks up to an hour after bar close."""
    store = resolve_store_dir(spark, store)
    job = TickBars(spark, store)
    runner.run_available_now(
        stream_table(spark, data_dir, "price_ticks"), job, f"{store}/progress/ticks"
    )
    return job.bars.read()


def stream_indicators(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest indicators, updating them for late and corrected bars."""
    store = resolve_store_dir(spark, store)
    study = (
        indicators.ema([20]) + indicators.rsi() + indicators.macd() + indicators.atr()
    )
    job = IndicatorStore(
        spark, f"{store}/live", study + indicators.adx() + indicators.obv()
    )
    stream = stream_table(spark, data_dir, "price_bars")
    runner.run_available_now(
        stream, lambda batch, _: job.refresh(batch), f"{store}/progress/indicators"
    )
    value_cols = ("close", "ema_20", "rsi", "macd", "macd_signal", "atr", "adx", "obv")
    return job.latest.read().select(
        "symbol", col(BAR_NO).alias("bars"), "bar_ts", *value_cols
    )


def stream_composite_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each symbol's composite levels, updating them for late and corrected bars."""
    store = resolve_store_dir(spark, store)
    job = LiveLevels(spark, store)
    runner.run_available_now(
        stream_table(spark, data_dir, "price_bars"), job, f"{store}/progress/levels"
    )
    return job.levels()


def stream_keyword_sentiment(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each keyword's current sentiment from a news stream, with a six-hour TTL."""
    store = resolve_store_dir(spark, store)
    job = KeywordCache(spark, store, read_lexicon(spark, data_dir))
    runner.run_available_now(
        stream_table(spark, data_dir, "news_fetches"), job, f"{store}/progress/news"
    )
    return job.tones.read()


def stream_trade_signals(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Generate each account's current signals from a stream of model scores."""
    store = resolve_store_dir(spark, store)
    job = LiveSignals(
        store,
        read_table(spark, data_dir, "trading_accounts"),
        signals.market_state(read_bars(spark, data_dir)),
        get_latest_sentiment(read_sentiment(spark, data_dir)),
        rules,
    )
    runner.run_available_now(
        stream_table(spark, data_dir, "model_scores"), job, f"{store}/progress/signals"
    )
    return job.signals.read()


def stream_order_gate(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run risk checks on an order stream by event time (when placed), not arrival time."""
    store = resolve_store_dir(spark, store)
    job = OrderGate(store, read_table(spark, data_dir, "trading_accounts"), rules)
    runner.run_available_now(
        stream_table(spark, data_dir, "order_requests"), job, f"{store}/progress/gate"
    )
    return job.decisions.read().select(*risk.DECISION_COLUMNS)


def stream_model_drift(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each model's daily metrics and drift flag from a stream of scored outcomes."""
    store = resolve_store_dir(spark, store)
    job = ModelDrift(spark, store, rules)
    runner.run_available_now(
        stream_table(spark, data_dir, "model_scores"), job, f"{store}/progress/drift"
    )
    return job.daily.read()
