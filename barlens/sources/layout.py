"""Time and key partitioning for the stored tables that jobs read in every batch.

Partition paths record the period length and bucket count as well as the period and bucket. Both
settings can therefore scale with the cluster and change between writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.settings import key_buckets, partition_days, task_rows

PARTITION_COLUMNS = ("_days", "_buckets", "_period", "_bucket")

# Keys hash to slots, and slots map to buckets. Partition filters list slots and days, never keys.
_HASH_SLOTS = 1024
# Above this many partition folders, writing without a shuffle produces files that are too small.
_FOLDER_COUNT_THRESHOLD = 32


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions rows by a period of the ``time`` column and a hash bucket of ``key``."""

    time: str
    key: str

    def formulas(self, spark: SparkSession) -> dict[str, str]:
        """Return the SQL expression for each of the ``PARTITION_COLUMNS``."""
        period_days = partition_days(spark)
        num_buckets = key_buckets(spark)
        day = _day(self.time)
        exprs = (
            period_days,
            num_buckets,
            f"{day} - pmod({day}, {period_days})",
            f"{self._slot} % {num_buckets}",
        )
        return dict(zip(PARTITION_COLUMNS, map(str, exprs)))

    def needs_gathering(self, batch_df: DataFrame) -> bool:
        """Return whether the batch needs a shuffle by partition columns to avoid small files."""
        spark = batch_df.sparkSession
        grouped = batch_df.groupBy(
            *(F.expr(f"bigint({x})") for x in self.formulas(spark).values())
        )
        num_folders, num_rows = (
            grouped.count().selectExpr("count(*)", "coalesce(sum(count), 0)").first()
        )
        has_enough_rows = (
            2 * num_rows >= spark.sparkContext.defaultParallelism * task_rows(spark)
        )
        return num_folders > _FOLDER_COUNT_THRESHOLD or not has_enough_rows

    def around(self, batch_df: DataFrame) -> Column:
        """Build a partition filter covering the days and keys in the batch."""
        agg_exprs = (f"collect_set({expr})" for expr in (_day(self.time), self._slot))
        [(days, slots)] = batch_df.selectExpr(*agg_exprs).collect()
        in_period = _matches_any(days, "x >= _period AND x < _period + _days")
        return in_period & _matches_any(slots, "x % _buckets = _bucket")

    def of_keys(self, keys_df: DataFrame) -> Column:
        """Build a partition filter covering the given keys across all periods."""
        [(slots,)] = keys_df.selectExpr(f"collect_set({self._slot})").collect()
        return _matches_any(slots, "x % _buckets = _bucket")

    def since(self, start_times_df: DataFrame) -> Column:
        """Build a partition filter covering each key from its ``start`` time onward."""
        start_days = (
            start_times_df.groupBy(F.expr(self._slot))
            .agg(F.expr(_day("min(start)")))
            .collect()
        )
        pairs = [f"array({slot}, {day})" for slot, day in start_days]
        return _matches_any(
            pairs, "x[0] % _buckets = _bucket AND x[1] < _period + _days"
        )

    @property
    def _slot(self) -> str:
        return f"int(pmod(xxhash64({self.key}), {_HASH_SLOTS}))"


def _day(time_expr: str) -> str:
    return f"unix_date(date({time_expr}))"


def _matches_any(values: list, condition: str) -> Column:
    values_sql = ", ".join(map(str, values))
    return F.expr(
        f"exists(array({values_sql}), x -> {condition})" if values else "false"
    )
