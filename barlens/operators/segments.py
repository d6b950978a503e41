"""Per-key window operations that stay parallel under data skew.

A window partitioned by symbol sends a symbol's whole history to one task. ``Segments`` leaves
regular keys unsplit and splits hot keys into segments, so that windows can be partitioned by key
and segment. A segment gets its context from overlap rows copied from adjacent segments, or from one
broadcast summary row. Splitting does not affect results, apart from floating-point rounding in sums.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barlens.functions.formulas import Formulas, aggregate, derive
from barlens.operators.latest import latest_per_key
from barlens.operators.skew import SEGMENT, HotKeys, broadcast_if_small
from barlens.settings import task_count
from barlens.sources.workspace import pin

POSITION_COLUMN = "_position"
OVERLAP_COLUMN = "_borrowed"

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class _RunningAggregate(NamedTuple):
    """SQL builders for a running aggregate: window function, segment summary and merge step."""

    in_window: Callable[[str], str]
    summary: Callable[[str], str]
    merge: Callable[[str, str], str]


_SUM = _RunningAggregate(
    in_window=lambda name: f"sum({name})",
    summary=lambda name: f"sum({name})",
    merge=lambda previous, current: f"coalesce({previous}, 0) + {current}",
)
_LAST_VALUE = _RunningAggregate(
    in_window=lambda name: f"last({name}) IGNORE NULLS",
    summary=lambda name: f"max_by({name}, {POSITION_COLUMN}) FILTER (WHERE {name} IS NOT NULL)",
    merge=lambda previous, current: f"coalesce({current}, {previous})",
)


def segment_window(key: str, *order_by: str) -> str:
    """Return a SQL window specification partitioned by key and segment."""
    return f"PARTITION BY {key}, {SEGMENT} ORDER BY {', '.join(order_by)}"


@dataclass(frozen=True)
class Segments:
    """A dataset separated into unsplit keys (``whole``) and segmented hot keys (``hot``), if any.

    Keys are never null, and ``order`` uniquely identifies a row within its key. Both constructors
    take an optional version column to deduplicate the input, keeping the highest version.
    """

    whole: DataFrame
    hot: DataFrame | None
    hot_keys: HotKeys
    order: tuple[str, ...]

    @classmethod
    def salted(
        cls,
        df: DataFrame,
        hot_keys: HotKeys,
        order_by: Sequence[str],
        version_col: str | None = None,
    ) -> Segments:
        """Salt hot keys by row hash, for operations that do not need adjacent rows."""
        regular_df, hot_df = _split_hot_keys(df, hot_keys, order_by, version_col)
        if hot_df is not None:
            hot_df = pin(hot_keys.salt(hot_df, order_by))
        return cls(regular_df, hot_df, hot_keys, tuple(order_by))

    @classmethod
    def ordered(
        cls,
        df: DataFrame,
        hot_keys: HotKeys,
        order_by: Sequence[str],
        version_col: str | None = None,
        before: int = 0,
        after: int = 0,
    ) -> Segments:
        """Split hot keys into contiguous segments, and add a 1-based ``POSITION_COLUMN`` per key.

        Each segment overlaps the ``before`` rows that precede it and the ``after`` rows that follow
        it, so window frames within those bounds are exact for its non-overlap rows.
        """
        key = hot_keys.column
        regular_df, hot_df = _split_hot_keys(df, hot_keys, order_by, version_col)
        regular_df = derive(
            regular_df,
            {POSITION_COLUMN: f"row_number() OVER ({segment_window(key, *order_by)})"},
        )
        if hot_df is not None:
            hot_df = _assign_segments(
                _add_row_numbers(hot_df, key, order_by),
                hot_keys.segment_rows,
                before,
                after,
            )
        return cls(regular_df, hot_df, hot_keys, tuple(order_by))

    @property
    def key(self) -> str:
        """The name of the partition key column."""
        return self.hot_keys.column

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Segments:
        """Apply a row-wise or per-segment transformation."""
        hot_df = None if self.hot is None else transform(self.hot)
        return replace(self, whole=transform(self.whole), hot=hot_df)

    def derive(self, *layers: Formulas) -> Segments:
        """Add or replace columns using row-wise formulas."""
        return self.map(lambda df: derive(df, *layers))

    def with_windows(self, *layers: Formulas) -> Segments:
        """Add or replace columns using window formulas over ``segment_window``."""
        return self._gathered().derive(*layers)

    def in_order(self) -> Segments:
        """Repartition and sort so each segment is contiguous in one partition, for a Python scan.

        Spark skips both steps after a window over the segments, which already produces this layout.
        """
        partitioned_df = self.hot_keys.in_tasks(self.whole.repartition(self.key))
        regular_df = partitioned_df.sortWithinPartitions(self.key, *self.order)
        if self.hot is None:
            return replace(self, whole=regular_df)
        hot_df = self._gathered().hot.sortWithinPartitions(
            self.key, SEGMENT, *self.order
        )
        return replace(self, whole=regular_df, hot=hot_df)

    def without_borrowed(self) -> Segments:
        """Drop the overlap rows. Call this once no remaining window needs them."""
        return self if self.hot is None else replace(self, hot=self._own_hot_rows())

    def rows(self) -> DataFrame:
        """Return all rows with their ``SEGMENT``, excluding overlap copies."""
        return (
            self.whole
            if self.hot is None
            else self.whole.unionByName(self._own_hot_rows())
        )

    def attach(self, lookup_df: DataFrame, keep_order: bool = False) -> Segments:
        """Left-join a lookup table of any size that has at most one row per key.

        ``keep_order`` uses a shuffle hash join, which avoids a sort but makes each task hold its
        partition of the lookup table in memory.
        """
        hot_df = None
        if self.hot is not None:
            lookup_df = pin(lookup_df)
            hot_df = self.hot.join(
                broadcast(lookup_df.filter(self.hot_keys.is_hot())), self.key, "left"
            )
        if keep_order:
            lookup_df = lookup_df.hint("shuffle_hash")
        return replace(
            self, whole=self.whole.join(lookup_df, self.key, "left"), hot=hot_df
        )

    def with_totals(self, aggregates: Formulas, by: Sequence[str] = ()) -> Segments:
        """Add group aggregates to every row, grouping by the key and the ``by`` columns."""
        group_cols = [self.key, *by]
        over_clause = f"OVER (PARTITION BY {', '.join(group_cols)})"
        regular_df = derive(
            self.whole,
            {name: f"{expr} {over_clause}" for name, expr in aggregates.items()},
        )
        if self.hot is None:
            return replace(self, whole=regular_df)
        totals_df = aggregate(self._own_hot_rows(), group_cols, aggregates)
        totals_df = broadcast_if_small(pin(totals_df)) if by else broadcast(totals_df)
        return replace(
            self, whole=regular_df, hot=self.hot.join(totals_df, group_cols, "left")
        )

    def accumulate(self, columns: Collection[str]) -> Segments:
        """Replace non-null columns with their cumulative sums (ordered segments only)."""
        masked_exprs = {name: f"if({OVERLAP_COLUMN}, 0, {name})" for name in columns}
        masked = (
            self
            if self.hot is None
            else replace(self, hot=derive(self.hot, masked_exprs))
        )
        return masked._running(_SUM, columns)

    def fill_forward(self, *columns: str) -> Segments:
        """Forward-fill nulls with the key's last non-null value (ordered segments only)."""
        return self._running(_LAST_VALUE, columns)

    def _running(self, agg: _RunningAggregate, columns: Collection[str]) -> Segments:
        """Compute a running aggregate per segment and merge in the carry from preceding segments.

        The carry is the same aggregate, computed over one summary row per segment.
        """
        over_cumulative = (
            f"OVER ({segment_window(self.key, *self.order)} {_CUMULATIVE_FRAME})"
        )
        partials = self.with_windows(
            {name: f"{agg.in_window(name)} {over_cumulative}" for name in columns}
        )
        if self.hot is None:
            return partials
        segment_keys = [self.key, SEGMENT]
        carry_cols = {f"_before_{name}": name for name in columns}
        over_preceding = (
            f"OVER (PARTITION BY {self.key} ORDER BY {SEGMENT} {_PRECEDING_FRAME})"
        )
        summary_exprs = {carry: agg.summary(name) for carry, name in carry_cols.items()}
        carry_df = derive(
            aggregate(self._own_hot_rows(), segment_keys, summary_exprs),
            {carry: f"{agg.in_window(carry)} {over_preceding}" for carry in carry_cols},
        )
        merge_exprs = {
            name: agg.merge(carry, name) for carry, name in carry_cols.items()
        }
        hot_df = derive(
            partials.hot.join(broadcast(carry_df), segment_keys, "left"), merge_exprs
        )
        return replace(partials, hot=hot_df.drop(*carry_cols))

    def _gathered(self) -> Segments:
        """Repartition hot segments with an explicit partition count, so AQE won't coalesce them."""
        if self.hot is None:
            return self
        num_partitions = max(
            2 * sum(self.hot_keys.segments.values()), task_count(self.hot.sparkSession)
        )
        return replace(
            self, hot=self.hot.repartition(num_partitions, self.key, SEGMENT)
        )

    def _own_hot_rows(self) -> DataFrame:
        if OVERLAP_COLUMN in self.hot.columns:
            return self.hot.filter(f"NOT {OVERLAP_COLUMN}").drop(OVERLAP_COLUMN)
        return self.hot


def _split_hot_keys(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], version_col: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and hot keys, deduplicating by highest ``version_col`` if given."""
    key = hot_keys.column
    regular_df = df
    hot_df = None
    if hot_keys.segments:
        regular_df = df.filter(~hot_keys.is_hot())
        hot_df = df.filter(hot_keys.is_hot())
        if version_col:
            hot_df = latest_per_key(hot_df, [key, *order_by], [version_col])
    regular_df = derive(hot_keys.in_tasks(regular_df), {SEGMENT: "0L"})
    if version_col:
        # This window shares its shuffle and its sort with the windows that follow.
        window = segment_window(key, *order_by, f"{version_col} DESC")
        is_duplicate = " AND ".join(
            f"lag({name}) OVER ({window}) <=> {name}" for name in order_by
        )
        regular_df = (
            derive(regular_df, {"_superseded": is_duplicate})
            .filter("NOT _superseded")
            .drop("_superseded")
        )
    return regular_df, hot_df


def _add_row_numbers(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``POSITION_COLUMN`` and the key's ``_length`` using range partitions instead of a window.

    Range bounds are sampled, so the partitions are materialised before they are counted. The
    offsets table has at most one row per partition plus one per hot key.
    """
    sorted_df = df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    id_exprs = {
        "_range": "spark_partition_id()",
        "_serial": "monotonically_increasing_id()",
    }
    indexed_df = pin(derive(sorted_df, id_exprs))
    sizes_df = aggregate(
        indexed_df, [key, "_range"], {"size": "count(*)", "last_serial": "max(_serial)"}
    )
    offsets_df = sizes_df.selectExpr(
        key,
        "_range",
        f"sum(size) OVER (PARTITION BY {key} ORDER BY _range) - last_serial AS _offset",
        f"sum(size) OVER (PARTITION BY {key}) AS _length",
    )
    joined_df = indexed_df.join(broadcast(offsets_df), [key, "_range"])
    return derive(joined_df, {POSITION_COLUMN: "_serial + _offset"}).drop(
        *id_exprs, "_offset"
    )


def _assign_segments(
    numbered_df: DataFrame, segment_rows: int, before: int, after: int
) -> DataFrame:
    """Assign each row to its segment and replicate it to the segments that overlap it."""

    def segment_id_expr(position: str) -> str:
        return f"({position} - 1) DIV {segment_rows}"

    first_segment = segment_id_expr(f"greatest({POSITION_COLUMN} - {after}, 1)")
    last_segment = segment_id_expr(f"least({POSITION_COLUMN} + {before}, _length)")
    return derive(
        numbered_df,
        {SEGMENT: f"explode(sequence({first_segment}, {last_segment}))"},
        {OVERLAP_COLUMN: f"{SEGMENT} != {segment_id_expr(POSITION_COLUMN)}"},
    ).drop("_length")
