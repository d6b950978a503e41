"""Technical indicators over each symbol's full history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barlens.functions.times import timestamp_literal
from barlens.jobs.indicator_store import IndicatorStore
from barlens.operators import indicators, signals
from barlens.operators.bars import BAR_KEY
from barlens.operators.studies import compute_study, estimate_latest
from barlens.plans.inputs import read_bars
from barlens.sources.loads import new_loads
from barlens.sources.tables import read_table
from barlens.sources.workspace import resolve_store_dir

# After this many bars a bar's weight is below 1e-26 even in the slowest average.
LOOKBACK_BARS = 6_000
BACKFILL_AGE = timedelta(days=7)


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 5, 10, 20, 50, 100 and 200 bars."""
    return compute_study(read_bars(spark, data_dir), indicators.sma())


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close over 5, 10, 20, 50, 100 and 200 bars."""
    return compute_study(read_bars(spark, data_dir), indicators.ema())


def moving_average_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the 10-bar average exceeds the 20-bar one (1) or not (-1), for SMA and EMA."""
    return compute_study(read_bars(spark, data_dir), indicators.crosses())


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI, which indicates overbought and oversold conditions."""
    return compute_study(read_bars(spark, data_dir), indicators.rsi())


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26-bar MACD line, its 9-bar signal line, and their difference."""
    return compute_study(read_bars(spark, data_dir), indicators.macd())


def momentum_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar momentum (points) and rate of change (percent) of the close."""
    return compute_study(read_bars(spark, data_dir), indicators.momentum())


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative volume, added on rising closes and subtracted on falling ones."""
    return compute_study(read_bars(spark, data_dir), indicators.obv())


def accumulation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative volume, weighted by the close's position in each bar's high-low range."""
    return compute_study(read_bars(spark, data_dir), indicators.accumulation())


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar ATR, a measure of volatility, in points and in percent."""
    return compute_study(read_bars(spark, data_dir), indicators.atr())


def average_directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar ADX, a measure of trend strength regardless of direction."""
    return compute_study(read_bars(spark, data_dir), indicators.adx())


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar CCI, a measure of the typical price's deviation from its mean."""
    return compute_study(read_bars(spark, data_dir), indicators.cci())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations, and their relative width."""
    return compute_study(read_bars(spark, data_dir), indicators.bollinger())


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume relative to its 20-bar moving average."""
    return compute_study(read_bars(spark, data_dir), indicators.volume_trend())


def market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current volatility and signed trend strength per symbol, used to adjust signals."""
    return signals.market_state(read_bars(spark, data_dir))


def approx_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's latest smoothed indicators, ignoring old bars of negligible weight."""
    study = (
        indicators.ema([20, 200])
        + indicators.atr()
        + indicators.rsi()
        + indicators.adx()
    )
    return estimate_latest(
        read_bars(spark, data_dir), study, LOOKBACK_BARS, ["close"]
    ).drop("natr")


def incremental_indicator_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally refresh stored indicators with new, late and corrected bars.

    An empty store is first backfilled from the older deliveries, then updated with the last week's.
    """
    study = (
        indicators.ema([20, 200])
        + indicators.rsi()
        + indicators.atr()
        + indicators.obv()
    )
    store = resolve_store_dir(spark, store)
    table = IndicatorStore(spark, f"{store}/refreshed", study)
    for load in new_loads(
        read_table(spark, data_dir, "price_bars"), f"{store}/progress/refresh"
    ):
        for batch in (
            [load] if table.rows.exists() else _split_backfill_and_incremental(load)
        ):
            table.refresh(batch)
    return table.rows.read().select(
        *BAR_KEY, "close", "ema_20", "ema_200", "rsi", "atr", "obv"
    )


def _split_backfill_and_incremental(deliveries: DataFrame) -> list[DataFrame]:
    max_loaded_at = deliveries.agg(F.max("loaded_at")).first()[0]
    is_backfill = col("loaded_at") < timestamp_literal(max_loaded_at - BACKFILL_AGE)
    return [deliveries.filter(is_backfill), deliveries.filter(~is_backfill)]
