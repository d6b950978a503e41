"""Global row numbering without moving the data to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def partition_offset(df: DataFrame, partition_id: Column, size: Column) -> Column:
    """Return the sum of ``size`` over all preceding partitions. Collects one row per partition."""
    partition_sizes = dict(df.groupBy(partition_id).agg(F.sum(size)).collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[partition_id]


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a zero-based ``index`` in ``order_by`` order, in which only identical rows may tie.

    ``materialize`` stores the sorted rows so that counting and numbering see the same partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("index", monotonically_increasing_id())
    )
    offset = partition_offset(sorted_df, shiftright("index", _ROW_BITS), lit(1))
    return sorted_df.withColumn("index", offset + col("index") % (1 << _ROW_BITS))
