"""Ingestion lag and data quality reports for raw bar deliveries."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from barlens.functions.formulas import aggregate
from barlens.functions.times import to_calendar_date, seconds_between
from barlens.operators.bars import BAR_KEY, VERSION_COLUMN, rejection_reason
from barlens.operators.skew import repartition_by_size

LAG_PERCENTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
# The rank error of a lag percentile is at most the day's row count divided by this.
LAG_ACCURACY = 2_000
# HyperLogLog distinct counts use 2**14 registers, for a standard error below 1%.
SKETCH_BITS = 14

# When the market opens and closes.
MARKET_HOURS = (time(9, 15), time(15, 30))


def approximate_lag(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per load day, estimating distinct symbols and lag percentiles in seconds."""
    lag = seconds_between(col("bar_ts"), col("loaded_at"))
    lag_df = deliveries.filter("bar_ts IS NOT NULL").select(
        to_calendar_date("loaded_at").alias("load_day"), "symbol", lag.alias("lag")
    )
    daily_aggs = {
        "deliveries": "count(*)",
        "symbols": f"hll_sketch_estimate(hll_sketch_agg(xxhash64(symbol), {SKETCH_BITS}))",
        "lags": f"percentile_approx(lag, array{tuple(LAG_PERCENTILES.values())}, {LAG_ACCURACY})",
    }
    percentile_exprs = (
        f"lags[{index}] AS {name}" for index, name in enumerate(LAG_PERCENTILES)
    )
    return (
        aggregate(lag_df, ["load_day"], daily_aggs)
        .selectExpr("*", *percentile_exprs)
        .drop("lags")
    )


def quality_report(
    deliveries: DataFrame, market_hours: tuple[time, time] = MARKET_HOURS
) -> DataFrame:
    """Count deliveries, bars and each type of data quality issue per symbol."""
    market_open, market_close = (
        f"INTERVAL '{boundary}' HOUR TO SECOND" for boundary in market_hours
    )
    time_of_day = "bar_ts - cast(date(bar_ts) AS timestamp_ntz)"
    flagged_df = deliveries.select(
        *BAR_KEY,
        VERSION_COLUMN,
        # Rows with a null timestamp belong to no bar, so salt them by load to avoid skew.
        when(isnull("bar_ts"), col(VERSION_COLUMN)).alias("untimed"),
        rejection_reason().isNull().alias("is_usable"),
        expr(
            "high < greatest(open, close) OR low > least(open, close) AS is_inconsistent"
        ),
    )
    group_keys = (*BAR_KEY, "untimed")
    load_counts = (
        repartition_by_size(flagged_df, deliveries.count(), *group_keys)
        .groupBy(*flagged_df.columns)
        .count()
    )
    bar_aggs = {
        "deliveries": "sum(count)",
        "loads": "count(*)",
        "versions": "count_if(is_usable)",
        "is_inconsistent": f"max_by(is_inconsistent, {VERSION_COLUMN}) FILTER (WHERE is_usable)",
    }
    symbol_aggs = {
        "deliveries": "sum(deliveries)",
        "repeated": "sum(deliveries - loads)",
        "unusable": "sum(loads - versions)",
        "bars": "count_if(versions > 0)",
        "corrected": "count_if(versions > 1)",
        "inconsistent": "count_if(is_inconsistent)",
        "off_hours": f"count_if(versions > 0 AND {time_of_day} NOT BETWEEN {market_open} AND {market_close})",
    }
    return aggregate(
        aggregate(load_counts, group_keys, bar_aggs), ["symbol"], symbol_aggs
    )
