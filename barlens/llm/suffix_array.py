"""Build a generalised suffix array with longest common prefixes (LCP) using DataFrame operations.

The input has one row per symbol: its ``position``, the exclusive ``end`` of its sequence and the
``symbol``, a non-negative integer. Positions are unique, and consecutive within a sequence.
Suffixes and common prefixes never cross a sequence boundary.

Frequent symbols do not cause task skew: they are aggregated before sorting, sorts range-partition
on unique keys, and adaptive query execution splits skewed joins. Windows are partitioned by
sequence or block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from barlens.llm.expressions import count_where
from barlens.llm.numbering import with_row_index
from barlens.llm.scratch import ScratchDirectory
from barlens.settings import task_count

# Blocks are hash-partitioned, so each task needs several to balance the load.
BLOCKS_PER_TASK = 8


def suffix_array(symbols: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each suffix's sorted ``index``, ``position`` and ``lcp`` with the previous suffix.

    Ties between equal suffixes are broken by position.
    """
    sorted_suffixes = with_row_index(
        _rank_by_doubling(symbols, scratch), ["ranks", "position"], scratch.table
    )
    return scratch.table(_with_common_prefixes(sorted_suffixes, symbols, scratch))


def lcp_intervals(
    suffixes: DataFrame, max_depth: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the members of the maximal suffix ranges that share 1 to ``max_depth`` symbols.

    The output has one row per ``depth`` and ``position``. ``length`` is the interval's full common
    prefix length, which may far exceed the depth, and ``first`` is its minimum position.
    """
    block_size = (
        suffixes.count() // (BLOCKS_PER_TASK * task_count(suffixes.sparkSession)) + 1
    )
    entries = suffixes.selectExpr(
        "*",
        f"index DIV {block_size} AS block",
        f"explode(sequence(1, {max_depth})) AS depth",
    )
    last_interval_start = F.max(when(col("lcp") < col("depth"), col("index")))
    block_window = Window.partitionBy("depth").orderBy("block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_starts = (
        entries.groupBy("depth", "block")
        .agg(last_interval_start.alias("opening"))
        .select(
            "depth", "block", F.max("opening").over(preceding_blocks).alias("carried")
        )
    )
    start_in_block = last_interval_start.over(
        Window.partitionBy("depth", "block").orderBy("index")
    )
    members = scratch.table(
        entries.join(broadcast(carried_starts), ["depth", "block"]).select(
            "depth",
            coalesce(start_in_block, "carried").alias("opening"),
            "position",
            "lcp",
        )
    )
    prefix_length = F.min(when(col("lcp") >= col("depth"), col("lcp")))
    intervals = scratch.table(
        members.groupBy("depth", "opening")
        .agg(prefix_length.alias("length"), F.min("position").alias("first"))
        .filter("length IS NOT NULL")
    )
    return members.join(intervals, ["depth", "opening"]).drop("opening", "lcp")


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("end").orderBy("position")


def _rank_by_doubling(symbols: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Compute ``ranks`` for each suffix's first 1, 2, 4, ... symbols until its order is resolved.

    A suffix is ``tied`` while a longer prefix could still distinguish it from another. A sequence
    leaves the loop once it has no tied suffixes, so later passes process only the longest repeats.
    """
    suffixes = symbols.select(
        "position",
        "end",
        lag("symbol").over(_sequence_window()).alias("before"),
        col("symbol").alias("rank"),
        array("symbol").alias("ranks"),
        lit(True).alias("tied"),
    )
    full_window = _sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_dfs, prefix_length = [], 1
    while True:
        next_rank = lead("rank", prefix_length, -1).over(_sequence_window())
        any_tied = F.max("tied").over(full_window)
        rank_pairs = scratch.table(
            suffixes.withColumns({"next": next_rank, "busy": any_tied})
        )
        resolved_dfs.append(
            rank_pairs.filter("NOT busy").select("position", "end", "before", "ranks")
        )
        unresolved_df = rank_pairs.filter("busy")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        pair_counts = (
            unresolved_df.groupBy("rank", "next").count().orderBy("rank", "next")
        )
        new_ranks = scratch.table(
            pair_counts.withColumn("name", monotonically_increasing_id())
        )
        prefix_length *= 2
        suffixes = unresolved_df.join(new_ranks, ["rank", "next"]).selectExpr(
            "position",
            "end",
            "before",
            "name AS rank",
            "if(tied, array_append(ranks, name), ranks) AS ranks",
            f"tied AND count > 1 AND end - position >= {prefix_length} AS tied",
        )


def _with_common_prefixes(
    sorted_suffixes: DataFrame, symbols: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Compute the LCP of adjacent suffixes, which their ranks bound to within a factor of two.

    If both suffixes are preceded by the same symbol, the LCP is reducible: it ends where the
    previous position's LCP ends. Symbols are compared only for irreducible pairs, whose LCPs sum
    to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = sorted_suffixes.select(
        (col("index") + 1).alias("index"), struct("*").alias("other")
    )
    matching_levels = count_where(
        zip_with("ranks", "other.ranks", lambda a, b: a == b), lambda is_equal: is_equal
    )
    upper_bound = F.pow(2, greatest(matching_levels, lit(0))).cast("long")
    min_suffix_length = expr("least(end - position, other.end - other.position)")
    pairs = scratch.table(
        sorted_suffixes.join(previous, "index", "left").select(
            "index",
            "position",
            "end",
            col("other.position").alias("neighbour"),
            expr("coalesce(before != other.before, true)").alias("irreducible"),
            least(shiftright(upper_bound, 1), min_suffix_length).alias("at_least"),
            least(upper_bound - 1, min_suffix_length).alias("at_most"),
        )
    )
    mismatches = (
        pairs.filter("irreducible AND at_least < at_most")
        .selectExpr(
            "position", "neighbour", "explode(sequence(at_least, at_most - 1)) AS step"
        )
        .selectExpr(
            "position", "step", "position + step AS here", "neighbour + step AS there"
        )
        .join(symbols.selectExpr("position AS here", "symbol AS own"), "here")
        .join(symbols.selectExpr("position AS there", "symbol AS other"), "there")
        .filter("own != other")
        .groupBy("position")
        .agg(F.min("step").alias("mismatch"))
    )
    prefix_end = expr("if(irreducible, position + coalesce(mismatch, at_most), NULL)")
    lcp = last(prefix_end, ignorenulls=True).over(_sequence_window()) - col("position")
    return pairs.join(mismatches, "position", "left").select(
        "index", "position", lcp.alias("lcp")
    )
