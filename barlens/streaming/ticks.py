"""Aggregate a stream of trades into hourly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlens.functions.times import truncate_to_hour, hours_interval
from barlens.operators.bars import hourly_bars, valid_ticks
from barlens.sources.layout import PartitionLayout
from barlens.sources.stored import KeyedTable

# Allowed lateness for a trade, measured from the end of its hourly window.
GRACE_HOURS = 1


class TickBars:
    """Writes hourly bars immediately and updates them with late trades during the grace period.

    Lateness is based on each trade's ``received_at``, not on the progress of the stream.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.ticks = KeyedTable(
            spark,
            f"{store}/ticks",
            """symbol string, bar_start timestamp_ntz, tick_id bigint, tick_ts timestamp_ntz,
                price double, quantity bigint""",
            layout=PartitionLayout("bar_start", "symbol"),
            keys=["bar_start", "symbol", "tick_id"],
        )
        self.bars = KeyedTable(
            spark,
            f"{store}/hourly_bars",
            """symbol string, bar_start timestamp_ntz, open double, high double, low double,
                close double, volume bigint, ticks bigint""",
            keys=["bar_start", "symbol"],
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = batch_df.filter(
            col("received_at")
            <= truncate_to_hour("tick_ts") + hours_interval(1 + GRACE_HOURS)
        )
        ticks_df = self.ticks.upsert_and_regroup(
            valid_ticks(on_time_df), self.bars.keys
        )
        self.bars.upsert(hourly_bars(ticks_df))
