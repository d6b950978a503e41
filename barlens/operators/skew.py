"""Detect hot keys that are too large for one task, and avoid join skew by broadcast or salting."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from barlens.functions.formulas import derive
from barlens.settings import (
    max_broadcast_bytes,
    min_segment_rows,
    task_count,
    task_rows,
)
from barlens.sources.workspace import pin, create_small_df

SEGMENT = "_segment"

# Segments are hash-partitioned, so it takes several per task to balance the load.
SEGMENTS_PER_TASK = 4

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``column``, each with its number of ``segments``.

    Segment size scales with the data, so all hot keys together have only a few segments per shuffle
    partition. A table with one row per hot key or per segment is therefore bounded by the cluster's
    settings, not by data volume, and is safe to broadcast. ``total_rows`` counts all keys' rows.
    """

    column: str
    segments: Mapping[Hashable, int]
    segment_rows: int
    total_rows: int

    @classmethod
    def find(cls, df: DataFrame, column: str, overhead: int = 0) -> HotKeys:
        """Detect keys whose row count exceeds two segments, reading only the key column.

        Every other key is small, or holds at most half of the average rows per task.
        ``overhead`` is the extra cost per segment in rows, such as overlap with adjacent segments.
        """
        min_rows = min_segment_rows(df.sparkSession, overhead)
        target_segments = SEGMENTS_PER_TASK * task_count(df.sparkSession)
        counts_df = df.groupBy(column).count()
        # The rollup yields two null-key rows: the subtotal of small keys and the grand total.
        masked_counts_df = derive(
            counts_df, {column: f"if(count > {2 * min_rows}, {column}, NULL)"}
        )
        sizes_df = masked_counts_df.rollup(column).agg(F.sum("count").alias("size"))
        top_keys_df = sizes_df.orderBy(isnotnull(column), desc("size")).limit(
            2 + target_segments
        )
        keys, row_counts = top_keys_df.toArrow().to_pydict().values()
        candidates = [(key, n) for key, n in zip(keys, row_counts) if key is not None][
            :target_segments
        ]
        segment_rows = max(
            min_rows, math.ceil(sum(n for _, n in candidates) / target_segments)
        )
        segment_counts = {
            key: math.ceil(n / segment_rows)
            for key, n in candidates
            if n > 2 * segment_rows
        }
        return cls(column, segment_counts, segment_rows, max(row_counts, default=0))

    def in_tasks(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Apply ``repartition_by_size`` by key to the counted DataFrame or one derived from it."""
        return repartition_by_size(df, self.total_rows, self.column, *extra_keys)

    def is_hot(self) -> Column:
        """Return a predicate that matches hot keys and can be pushed down to the scan."""
        return col(self.column).isin(list(self.segments))

    def salt(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add a ``SEGMENT`` salt, hashed from ``salt_cols`` for hot and null keys, otherwise 0."""
        hash_expr = f"xxhash64({', '.join(salt_cols)})"
        segment_expr = (
            f"if({self.column} IS NULL, {hash_expr}, pmod({hash_expr}, _segments))"
        )
        return derive(self._with_segment_counts(df), {SEGMENT: segment_expr}).drop(
            "_segments"
        )

    def copy_to_segments(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SEGMENT`` of its key."""
        segment_expr = "explode(sequence(0L, _segments - 1))"
        return derive(self._with_segment_counts(df), {SEGMENT: segment_expr}).drop(
            "_segments"
        )

    def _with_segment_counts(self, df: DataFrame) -> DataFrame:
        schema = f"{self.column} {dict(df.dtypes)[self.column]}, _segments bigint"
        counts_df = create_small_df(df.sparkSession, self.segments.items(), schema)
        return df.join(broadcast(counts_df), self.column, "left").fillna(
            1, ["_segments"]
        )


def repartition_by_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to fit ``row_count`` rows, if they need more than one task per core.

    Spark's partition count does not scale with the data, so per-task sorts and hash tables would.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(row_count / (cores * task_rows(spark)))
    return df.repartition(cores * tasks_per_core, *keys) if tasks_per_core > 1 else df


def is_broadcastable(df: DataFrame) -> bool:
    """Measure whether ``df`` is small enough to broadcast. Materialise expensive inputs first."""
    length_exprs = (
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    )
    row_bytes_expr = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    [(total_bytes,)] = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").collect()
    return total_bytes <= max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it; otherwise the join shuffles."""
    return broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on ``join_key``, broadcasting a small lookup or else salting the hot keys of ``df``.

    The values of ``salt_cols`` should vary among the rows of a hot key.
    """
    lookup_df = pin(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    hot_keys = HotKeys.find(df, join_key)
    salted_df = hot_keys.in_tasks(hot_keys.salt(df, salt_cols), SEGMENT)
    replicated_df = hot_keys.in_tasks(hot_keys.copy_to_segments(lookup_df), SEGMENT)
    return salted_df.join(replicated_df, [join_key, SEGMENT], how).drop(SEGMENT)
