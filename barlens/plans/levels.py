"""Support and resistance levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from barlens.operators import feeds, indicators, levels, pivots, signals, swings
from barlens.operators import volume_profile as profile
from barlens.operators.bars import BAR_KEY
from barlens.operators.features import forward_targets
from barlens.operators.studies import Study, compute_study, lag_expr
from barlens.plans.inputs import read_bars
from barlens.sources.stored import KeyedTable
from barlens.sources.tables import read_table
from barlens.sources.workspace import pin, resolve_store_dir

SCREEN_SIZE = 20


def composite_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute and upsert one support and one resistance per symbol, combining four methods.

    A level's strength is the fraction of methods that agree with it.
    """
    path = f"{resolve_store_dir(spark, store)}/levels"
    table = KeyedTable(spark, path, levels.LEVEL_SCHEMA, keys=["symbol"])
    table.upsert(levels.composite_levels(read_bars(spark, data_dir)))
    return table.read()


def daily_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute composite levels as of the end of each trading day, without look-ahead bias."""
    return levels.daily_levels(read_bars(spark, data_dir))


def level_hold_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often daily levels held on the next trading day, to evaluate strength scores."""
    return levels.hold_rates(read_bars(spark, data_dir))


def level_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that break a prior-day level, with their relative volume and forward return."""
    bars = read_bars(spark, data_dir)
    prev_close_study = Study(
        {"previous_close": "_last_close"},
        [{"_last_close": lag_expr("close")}],
        before=1,
    )
    study = (
        prev_close_study
        + indicators.volume_trend()
        + forward_targets().only("future_return")
    )
    breakouts = levels.breakouts(
        compute_study(bars, study, keep=["close"]), levels.daily_levels(bars)
    )
    level_cols = ("side", "based_on", "level", "strength")
    return breakouts.select(
        *BAR_KEY, *level_cols, "close", "volume_trend", "future_return"
    )


def fallback_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute composite levels using only each symbol's best available price source."""
    fetches, files = (
        read_table(spark, data_dir, f"price_{kind}") for kind in ("fetches", "files")
    )
    selected_bars = pin(
        feeds.best_available_bars(fetches, files, read_bars(spark, data_dir))
    )
    bar_counts = selected_bars.groupBy("symbol", "source").agg(count("*").alias("bars"))
    return bar_counts.join(levels.composite_levels(selected_bars), "symbol")


def level_proximity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 symbols nearest to their support and the 20 nearest to their resistance."""
    bars = read_bars(spark, data_dir)
    nearest = pin(levels.nearest_to_levels(levels.composite_levels(bars), SCREEN_SIZE))
    # The screen has a fixed size, so it is safe to broadcast. Only its symbols need a trend.
    screened_bars = bars.join(
        broadcast(nearest.select("symbol")), "symbol", "left_semi"
    )
    screen = nearest.join(
        signals.market_state(screened_bars).select("symbol", "trend"), "symbol"
    )
    detail_cols = ("close", "level", "distance", "strength", "trend")
    return screen.select("side", "place", "symbol", *detail_cols)


def pivot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's classic pivot point, with two support and two resistance levels."""
    return pivots.bar_pivots(read_bars(spark, data_dir))


def weekly_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's pivot, S1 and R1 from the full week it falls in, including later bars."""
    return pivots.weekly_pivots(read_bars(spark, data_dir))


def prior_period_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly pivots from the prior period, avoiding look-ahead bias."""
    return pivots.prior_period_pivots(read_bars(spark, data_dir))


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swing highs and lows relative to two bars on either side; other bars get 0."""
    return compute_study(read_bars(spark, data_dir), swings.swing_points())


def level_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the swing prices of the last 100 bars into levels, ranked by touch count."""
    return swings.compute_level_clusters(
        swings.compute_price_action(read_bars(spark, data_dir))
    )


def swing_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top three swing levels per side, by touch count."""
    price_action = swings.compute_price_action(read_bars(spark, data_dir))
    return swings.with_swing_levels(price_action).select("symbol", *swings.SWING_LEVELS)


def fibonacci_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 38.2%, 50% and 61.8% retracements of the trailing 20-bar range."""
    return compute_study(read_bars(spark, data_dir), swings.retracements())


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bar count and volume into ten equal-width bins over each symbol's close range."""
    return profile.band_rows(profile.profiles(read_bars(spark, data_dir)))


def volume_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoints of each symbol's two highest-volume price bins."""
    profiles = profile.profiles(read_bars(spark, data_dir))
    return profile.with_volume_levels(profiles).select("symbol", *profile.VOLUME_LEVELS)
