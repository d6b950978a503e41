"""Skew-aware exact deduplication that avoids shuffling heavily duplicated texts.

Texts are compared after collapsing each run of whitespace to one space. A Misra-Gries sketch finds
candidate heavy-hitter digests, and an exact aggregation verifies them and picks the document to
keep. The heavy hitters are broadcast, so their duplicates are resolved map-side. Every other digest
accounts for less than half the rows of an average task and is shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from barlens.llm.corpus import text_or_empty
from barlens.settings import task_count
from barlens.sources.workspace import pin

MIN_COUNTERS = 1024
# Maximum number of counters supported by Spark's freqItems.
MAX_COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the whitespace-normalised text."""
    return unhex(sha2(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "), 256))


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Find duplicated digests that account for more than ``1 / counters`` of the rows.

    Returns ``digest``, ``keep_id`` and ``group_size``. The result always has fewer than
    ``counters`` rows, so it is safe to broadcast. The default is two counters per shuffle
    partition, clamped between ``MIN_COUNTERS`` and ``MAX_COUNTERS``.
    """
    target_counters = max(MIN_COUNTERS, 2 * task_count(digests.sparkSession))
    counters = counters or min(target_counters, MAX_COUNTERS)
    # Hex-encode the digests because freqItems compares byte arrays by identity.
    sketch = digests.select(F.hex("digest").alias("item")).freqItems(
        ["item"], 1 / counters
    )
    candidates = sketch.select(explode("item_freqItems").alias("item"))
    return pin(
        digests.join(broadcast(candidates), col("digest") == unhex("item"), "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, digests.count() // counters))
    )


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The smallest ``doc_id`` in each duplicate group is kept. Null and empty texts are equal.
    Repeated rows all count towards ``group_size`` and get the same result. A null ``doc_id`` is
    kept only if its group has no non-null ID. Other columns are ignored.
    """
    digests = pin(_compute_digests(docs))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    long_tail = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"keep_id": F.min("doc_id").over(window), "group_size": count("*").over(window)}
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(long_tail)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate to exactly one row per text, preserving all columns.

    The retained row is one that ``find_exact_duplicates`` marks as ``kept``.
    """
    heavy_hitters = broadcast(find_heavy_hitters(pin(_compute_digests(docs)), counters))
    row_num = row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
    )
    return (
        _compute_digests(docs, struct("*").alias("row"))
        .join(heavy_hitters, "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
    )


def _compute_digests(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return docs.select(
        doc_id, text_digest(text_or_empty(docs)).alias("digest"), *extra_cols
    )
