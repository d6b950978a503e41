"""Bars: validation, corrections, repair and resampling.

Operators take raw bars as input. A row is valid only if it has a ``bar_ts`` and five finite OHLCV
values. If the DataFrame has a ``load_id`` it may hold several versions of one bar, of which the
highest is kept; deduplication reuses a shuffle that the operator needs anyway.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, isnotnull, isnull, when

from barlens.functions.formulas import aggregate, derive
from barlens.functions.numeric import is_finite
from barlens.functions.times import to_calendar_date, truncate_to_hour, truncate_to_week
from barlens.operators.latest import latest_per_key, latest_n_per_key
from barlens.operators.segments import Segments
from barlens.operators.skew import HotKeys, repartition_by_size
from barlens.sources.tables import OHLCV
from barlens.sources.workspace import pin

BAR_KEY = ("symbol", "bar_ts")
BAR_COLUMNS = (*BAR_KEY, *OHLCV)
VERSION_COLUMN = "load_id"

# Aggregates for a period's highest high, lowest low and last close.
PERIOD_PRICE_AGGREGATES = {
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, bar_ts)",
}

# Distinct timestamps hashed into Spark's fixed-size bitmap. Collisions make this a lower bound.
_BAR_COUNT_LOWER_BOUND = (
    "bitmap_count(bitmap_construct_agg(pmod(xxhash64(bar_ts), 32768)))"
)


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return when(isnull("bar_ts"), "no_time").when(~is_finite(*OHLCV), "bad_number")


def valid_bars(bars: DataFrame) -> DataFrame:
    """Keep rows with a timestamp and finite OHLCV values, so invalid corrections are ignored.

    Raises ``ValueError`` if any required bar column is missing.
    """
    if missing := [name for name in BAR_COLUMNS if name not in bars.columns]:
        raise ValueError(f"bars lack these columns: {', '.join(missing)}")
    return bars.filter(isnotnull("bar_ts") & is_finite(*OHLCV))


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and timestamp, keeping the latest valid version."""
    valid_df = valid_bars(bars)
    if not _get_version_column(bars):
        return valid_df
    partitioned_df = repartition_by_size(valid_df, bars.count(), *BAR_KEY)
    return latest_per_key(partitioned_df, BAR_KEY, [VERSION_COLUMN]).drop(
        VERSION_COLUMN
    )


def distinct_bar_keys(bars: DataFrame) -> DataFrame:
    """Return the distinct symbol and timestamp pairs of the valid bars."""
    return valid_bars(bars).select(*BAR_KEY).distinct()


def find_hot_symbols(bars: DataFrame, window_span: int = 0) -> HotKeys:
    """Find symbols with too many rows for one task, given windows of ``window_span`` bars."""
    return HotKeys.find(bars, "symbol", overhead=window_span)


def ordered_bars(
    bars: DataFrame,
    hot_keys: HotKeys,
    columns: Collection[str],
    before: int = 0,
    after: int = 0,
) -> Segments:
    """Return ``columns`` of the deduplicated bars in time order, for windows with these bounds."""
    pruned_df = _prune_columns(bars, columns)
    return Segments.ordered(
        pruned_df, hot_keys, ["bar_ts"], _get_version_column(bars), before, after
    )


def salted_bars(
    bars: DataFrame, hot_keys: HotKeys, columns: Collection[str]
) -> Segments:
    """Return ``columns`` of the deduplicated bars, salted for per-symbol totals and lookups."""
    return Segments.salted(
        _prune_columns(bars, columns), hot_keys, ["bar_ts"], _get_version_column(bars)
    )


def recent_bars(
    bars: DataFrame,
    count: int,
    hot_keys: HotKeys | None = None,
    group_by: Collection[str] = (),
) -> DataFrame:
    """Return the last ``count`` bars per symbol and ``group_by``; ``recency`` 1 is the latest."""
    hot_keys = hot_keys or find_hot_symbols(bars)
    return latest_n_per_key(
        valid_bars(bars), hot_keys, "bar_ts", count, _get_version_column(bars), group_by
    ).drop(VERSION_COLUMN)


def recent_bars_by_day(bars: DataFrame, count: int, hot_keys: HotKeys) -> DataFrame:
    """Return ``recent_bars`` for every ``trade_day``, partitioned by symbol.

    Only hot symbols are pre-filtered before the shuffle, as the limit drops few rows from the rest.
    """
    day_key = ["trade_day"]
    dated_df = valid_bars(bars).withColumn("trade_day", to_calendar_date("bar_ts"))
    if hot_keys.segments:
        recent_hot_df = latest_n_per_key(
            dated_df.filter(hot_keys.is_hot()),
            hot_keys,
            "bar_ts",
            count,
            _get_version_column(bars),
            day_key,
        )
        non_hot_df = dated_df.filter(isnull("symbol") | ~hot_keys.is_hot())
        dated_df = non_hot_df.unionByName(recent_hot_df.drop("recency"))
    partitioned_df = hot_keys.in_tasks(dated_df.repartition("symbol"))
    return recent_bars(partitioned_df, count, replace(hot_keys, segments={}), day_key)


def prune_hot_symbol_history(
    bars: DataFrame, hot_keys: HotKeys, min_bars: int
) -> DataFrame:
    """For hot symbols, drop the days that are followed by at least ``min_bars`` bars."""
    hot_df = (
        valid_bars(bars)
        .filter(hot_keys.is_hot())
        .withColumn("day", to_calendar_date("bar_ts"))
    )
    daily_counts = aggregate(
        hot_df, ["symbol", "day"], {"bars": _BAR_COUNT_LOWER_BOUND}
    )
    later_bars = "sum(bars) OVER (PARTITION BY symbol ORDER BY day DESC) - bars"
    retained_days = derive(daily_counts, {"later_bars": later_bars}).filter(
        f"later_bars < {min_bars}"
    )
    first_days = broadcast(
        pin(aggregate(retained_days, ["symbol"], {"first_day": "min(day)"}))
    )
    return (
        bars.join(first_days, "symbol", "left")
        .filter("first_day IS NULL OR date(bar_ts) >= first_day")
        .drop("first_day")
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar."""
    order_by = ["bar_ts", VERSION_COLUMN] if _get_version_column(bars) else ["bar_ts"]
    return latest_per_key(valid_bars(bars), ["symbol"], order_by)


def repair_ranges(bars: DataFrame) -> DataFrame:
    """Widen high and low until they enclose open and close; ``repaired`` flags the changed bars."""
    repairs = {
        "high": "greatest(high, open, close)",
        "low": "least(low, open, close)",
        "repaired": "high < greatest(open, close) OR low > least(open, close)",
    }
    return derive(deduplicate_bars(bars), repairs).select(*BAR_COLUMNS, "repaired")


def resample(bars: DataFrame, period_start: Column) -> DataFrame:
    """Compute ``PERIOD_PRICE_AGGREGATES`` and a ``bars`` count per symbol and ``period_start``."""
    periods = deduplicate_bars(bars).withColumn("period_start", period_start)
    return aggregate(
        periods,
        ["symbol", "period_start"],
        PERIOD_PRICE_AGGREGATES | {"bars": "count(*)"},
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Resample bars by calendar day."""
    return resample(bars, to_calendar_date("bar_ts"))


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample bars by ISO week, adding ``iso_year`` and ``iso_week``."""
    iso_week_exprs = {
        "iso_year": "extract(YEAROFWEEK FROM period_start)",
        "iso_week": "weekofyear(period_start)",
    }
    return derive(resample(bars, truncate_to_week("bar_ts")), iso_week_exprs)


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return distinct ticks with a timestamp and a finite price, adding an hourly ``bar_start``."""
    return (
        ticks.filter(isnotnull("tick_ts") & is_finite("price"))
        .select("tick_id", "symbol", "tick_ts", "price", "quantity")
        .distinct()
        .withColumn("bar_start", truncate_to_hour("tick_ts"))
    )


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate the output of ``valid_ticks`` into OHLCV bars."""
    bar_aggs = {
        "open": "min_by(price, struct(tick_ts, tick_id))",
        "high": "max(price)",
        "low": "min(price)",
        "close": "max_by(price, struct(tick_ts, tick_id))",
        "volume": "sum(coalesce(quantity, 0))",
        "ticks": "count(*)",
    }
    return aggregate(ticks, ["symbol", "bar_start"], bar_aggs)


def _get_version_column(bars: DataFrame) -> str | None:
    return VERSION_COLUMN if VERSION_COLUMN in bars.columns else None


def _prune_columns(bars: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select the required columns early: Catalyst cannot prune through hot symbols' checkpoints."""
    required_columns = {*BAR_KEY, VERSION_COLUMN, *columns}
    return valid_bars(bars).selectExpr(
        *(name for name in bars.columns if name in required_columns)
    )
