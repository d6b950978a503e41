"""Merge late-arriving, duplicate and corrected bars into a single history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.functions.formulas import aggregate
from barlens.operators.bars import BAR_KEY, VERSION_COLUMN, rejection_reason, valid_bars
from barlens.sources.layout import PartitionLayout
from barlens.sources.stored import KeyedTable, Table, time_range_filter
from barlens.sources.tables import BAR_SCHEMA, OHLCV, SCHEMAS


class BarHistory:
    """Maintains the latest version of each bar, a ledger of loaded versions, and rejected rows."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.bars = KeyedTable(
            spark,
            f"{store}/bar_history",
            f"{BAR_SCHEMA}, load_id bigint, versions bigint",
            keys=["bar_ts", "symbol"],
        )
        self.ledger = Table(
            spark,
            f"{store}/bar_ledger",
            f"{BAR_SCHEMA}, load_id bigint",
            layout=PartitionLayout("bar_ts", "symbol"),
        )
        self.rejects = KeyedTable(
            spark,
            f"{store}/rejected_bars",
            f"{SCHEMAS['price_bars']}, problem string",
            keys=[VERSION_COLUMN],
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Ingest a batch, recomputing each affected bar from all its versions and upserting it."""
        checked = batch_df.withColumn("problem", rejection_reason())
        self.rejects.upsert(checked.filter("problem IS NOT NULL").distinct())
        is_incremental = self.ledger.exists()
        versions = new_bars = self.ledger.append(valid_bars(batch_df))
        if is_incremental:
            candidates = (
                self.ledger.around(new_bars)
                .read()
                .filter(time_range_filter(new_bars, "bar_ts"))
            )
            versions = candidates.join(
                new_bars.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
            )
        latest_aggs = {name: f"max_by({name}, {VERSION_COLUMN})" for name in OHLCV}
        version_aggs = {
            VERSION_COLUMN: f"max({VERSION_COLUMN})",
            "versions": f"count(DISTINCT {VERSION_COLUMN})",
        }
        self.bars.upsert(aggregate(versions, BAR_KEY, latest_aggs | version_aggs))
