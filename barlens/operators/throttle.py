"""Throttle rows with a rate limiter that starts a cooldown after each accepted row.

Sentiment cache refreshes and the cooldown between trades both work this way. Accepting a row
depends on the previously accepted one, so the selection is sequential. However, few rows are
accepted, and they can be found without sending all rows to a single task:

1. Spark aggregates equivalent rows into time spans, each represented by its first row.
2. The limiter scans the spans. A span is unresolved only if a cooldown expires inside it.
3. Spark splits only the unresolved spans and repeats the scan. Once none remain, it is exact.

The ``at`` column holds each row's timestamp in microseconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barlens.functions.formulas import aggregate, derive
from barlens.kernels.gates import (
    CHOSEN,
    UNSURE,
    CooldownLimiter,
    throttle_rows,
    evaluate_spans,
)
from barlens.operators.skew import HotKeys, broadcast_if_small
from barlens.sources.workspace import pin

# A span with more rows than this is split into at most this many parts; others split by timestamp.
MAX_SPAN_SPLITS = 1_000
# Approximate cost of the repeated scans, expressed as extra rows per segment.
SCAN_OVERHEAD_ROWS = 50_000


def throttle_timestamps(timestamps_df: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the distinct rows a global cooldown accepts. Rows sharing an ``at`` must be identical.

    A single task scans the distinct timestamps if there are few enough, otherwise only their spans.
    """
    keyed_df = derive(timestamps_df.distinct(), {"_gate": "0"})
    if HotKeys.find(keyed_df, "_gate", SCAN_OVERHEAD_ROWS).segments:
        return throttle_hot_key_rows(
            keyed_df, "_gate", partial(CooldownLimiter, cooldown_micros)
        ).drop("_gate")
    sorted_df = timestamps_df.distinct().repartition(1).sortWithinPartitions("at")
    return sorted_df.mapInArrow(
        lambda batches: throttle_rows(batches, cooldown_micros), timestamps_df.schema
    )


def throttle_hot_key_rows(
    df: DataFrame,
    key: str,
    limiter_factory: Callable[[], CooldownLimiter],
    tie_break_cols: Sequence[str] = (),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows each key's limiter accepts when ordered by ``at`` and ``tie_break_cols``.

    ``group_cols`` must be non-null, and the limiter must treat rows that match on them identically.
    """
    # Each span lies within a time bucket one cooldown long, so at most one of its rows is accepted.
    bucketed_df = pin(derive(df, {"_slot": f"at - pmod(at, {limiter_factory().gap})"}))
    bucket_keys = [key, *group_cols, "_slot"]
    value_cols = [
        name
        for name in dict.fromkeys(["at", *tie_break_cols, *df.columns])
        if name not in bucket_keys
    ]
    spans_df = _aggregate_spans(bucketed_df, bucket_keys, "0", value_cols)
    while True:
        spans_df = pin(_scan_spans(spans_df, key, limiter_factory, tie_break_cols))
        unresolved_df = spans_df.filter(f"verdict = '{UNSURE}'")
        if unresolved_df.isEmpty():
            return spans_df.filter(f"verdict = '{CHOSEN}'").select(*df.columns)
        resolved_df = spans_df.filter(f"verdict != '{UNSURE}'").drop("verdict")
        spans_df = resolved_df.unionByName(
            _split_spans(unresolved_df, bucketed_df, bucket_keys, value_cols)
        )


def _scan_spans(
    spans_df: DataFrame,
    key: str,
    limiter_factory: Callable[[], CooldownLimiter],
    tie_break_cols: Sequence[str] = (),
) -> DataFrame:
    sorted_df = spans_df.repartition(key).sortWithinPartitions(
        key, "at", *tie_break_cols
    )
    schema = StructType(list(spans_df.schema)).add("verdict", "string")
    return sorted_df.mapInArrow(
        lambda batches: evaluate_spans(batches, key, limiter_factory), schema
    )


def _aggregate_spans(
    df: DataFrame,
    bucket_keys: Sequence[str],
    sub_bucket_expr: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Build one span per bucket and sub-bucket: its first row, last timestamp and row count."""
    first_row_expr = f"min(struct({', '.join(value_cols)}))"
    aggregates = {"_first": first_row_expr, "last_at": "max(at)", "_size": "count(*)"}
    spans_df = aggregate(
        derive(df, {"_part": sub_bucket_expr}), [*bucket_keys, "_part"], aggregates
    )
    return spans_df.selectExpr(*bucket_keys, "_first.*", "last_at", "_size")


def _split_spans(
    spans_df: DataFrame,
    df: DataFrame,
    bucket_keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Split spans into parts with well under ``MAX_SPAN_SPLITS`` rows each, where possible."""
    num_splits_expr = f"least(ceil(4 * _size / {MAX_SPAN_SPLITS}), {MAX_SPAN_SPLITS})"
    width_expr = (
        f"if(_size > {MAX_SPAN_SPLITS}, ceil((last_at - at) / {num_splits_expr}), 1)"
    )
    bounds_df = spans_df.selectExpr(
        *bucket_keys, "at AS _from", "last_at AS _to", f"{width_expr} AS _width"
    )
    span_rows_df = df.join(broadcast_if_small(bounds_df), list(bucket_keys)).filter(
        "at BETWEEN _from AND _to"
    )
    return _aggregate_spans(
        span_rows_df, bucket_keys, "at - pmod(at, _width)", value_cols
    )
