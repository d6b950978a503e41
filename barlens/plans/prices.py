"""Price ingestion from API responses, files, bar loads and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.jobs.bar_history import BarHistory
from barlens.jobs.price_feed import PriceFeed
from barlens.jobs.price_files import CsvImport, PriceSources
from barlens.operators import bars, feeds
from barlens.plans.inputs import read_bars
from barlens.sources import csv_files
from barlens.sources.loads import new_loads
from barlens.sources.tables import OHLCV, read_table
from barlens.sources.workspace import resolve_store_dir


def price_feed_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse raw price responses into typed bars, keeping the latest fetch for each bar.

    Also stores each symbol's snapshot with its fetch time, and quarantines invalid responses.
    """
    store = resolve_store_dir(spark, store)
    feed = PriceFeed(spark, store)
    fetches = read_table(spark, data_dir, "price_fetches")
    for load in new_loads(fetches, f"{store}/progress/price_feed"):
        feed.ingest(load)
    return feed.live_bars()


def snapshot_cache_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert each symbol's latest successful response as a fallback for service outages."""
    store = resolve_store_dir(spark, store)
    feed = PriceFeed(spark, store)
    fetches = read_table(spark, data_dir, "price_fetches")
    for load in new_loads(fetches, f"{store}/progress/snapshots"):
        feed.update_snapshots(load)
    return feed.snapshots.read()


def fetch_health_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's feed health after every fetch, and whether to use fallback data."""
    return feeds.health_trail(read_table(spark, data_dir, "price_fetches"))


def csv_bar_import(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Import typed bars from CSVs with varying headers, quarantining invalid files and lines."""
    store = resolve_store_dir(spark, store)
    job = CsvImport(spark, store)
    files = read_table(spark, data_dir, "price_files")
    for load in new_loads(files, f"{store}/progress/csv_import"):
        job.load(load)
    return job.bars.read()


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns required for indicators are missing from each price file."""
    return csv_files.check_headers(read_table(spark, data_dir, "price_files"))


def price_source_fallback(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Select bars per symbol from the first non-empty source: live, file, cache, recent history."""
    tables = (
        read_table(spark, data_dir, f"price_{kind}")
        for kind in ("fetches", "files", "bars")
    )
    return PriceSources(spark, resolve_store_dir(spark, store)).choose(*tables)


def bar_history_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge late, duplicate and corrected bars into the stored history, keeping one row per bar."""
    store = resolve_store_dir(spark, store)
    history = BarHistory(spark, store)
    deliveries = read_table(spark, data_dir, "price_bars")
    for load in new_loads(deliveries, f"{store}/progress/bar_history"):
        history.merge(load)
    return history.bars.read()


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 30 most recent bars, ranked newest first."""
    recent = bars.recent_bars(read_bars(spark, data_dir), feeds.HISTORY_BARS)
    return recent.select(*bars.BAR_KEY, "recency", *OHLCV)


def ohlc_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars, widening the high-low range where needed to include the open and close."""
    return bars.repair_ranges(read_bars(spark, data_dir))


def weekly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's high, low and close per ISO week."""
    weekly_bars = bars.weekly_bars(read_bars(spark, data_dir))
    return weekly_bars.select(
        "symbol", "iso_year", "iso_week", "high", "low", "close", "bars"
    )


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into hourly OHLCV bars, with no cutoff for late-arriving ticks."""
    return bars.hourly_bars(
        bars.valid_ticks(read_table(spark, data_dir, "price_ticks"))
    )
