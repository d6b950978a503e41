"""Select the latest rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, when

from barlens.functions.formulas import aggregate, derive
from barlens.operators.skew import HotKeys


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, compared in column order.

    Ordering columns must be non-null, and tied rows must be exact duplicates. Using an aggregate
    rather than a ranking window means each task shuffles one row per key, regardless of skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    if len(order_by) == 1:
        # Per-column aggregates can be pruned, and need no sort for numeric types.
        latest_df = aggregate(
            df, keys, {name: f"max_by({name}, {order_by[0]})" for name in value_columns}
        )
    else:
        latest_expr = (
            f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
        )
        latest_df = aggregate(df, keys, {"_pick": latest_expr}).selectExpr(
            *keys, "_pick.*"
        )
    return latest_df.selectExpr(*df.columns)


def latest_n_per_key(
    df: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    count: int,
    version_col: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the last ``count`` rows per key and ``group_by``; ``recency`` 1 is the latest.

    Rows with the same timestamp are deduplicated by highest ``version_col``. Spark also applies the
    rank filter before the shuffle, so older rows are dropped map-side. Versioned hot keys are first
    ranked per input partition, which reduces any number of duplicates before they reach one task.
    """

    def select_latest_n(
        candidates: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        recency = f"dense_rank() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {time_col} DESC)"
        recent_df = derive(candidates, {"recency": recency}).filter(
            f"recency <= {count}"
        )
        return (
            latest_per_key(recent_df, [*partition_by, time_col], [version_col])
            if version_col
            else recent_df
        )

    keys = [hot_keys.column, *group_by]
    if version_col and hot_keys.segments:
        salted_df = df.withColumn(
            "_task", when(hot_keys.is_hot(), spark_partition_id())
        )
        df = select_latest_n(salted_df, [*keys, "_task"]).drop("_task", "recency")
    return select_latest_n(df, keys)
