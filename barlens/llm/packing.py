"""Build length-bucketed training batches with minimal padding.

A document longer than ``max_length`` is split into several sequences, so no token is lost and the
length histogram has at most ``max_length`` rows regardless of corpus size. Dynamic programming
over that histogram picks the bucket boundaries. Within a bucket, sequences are shuffled by a seeded
hash and grouped by row index into batches that fit the token budget. The index comes from a
range-partitioned sort on that hash, so even a heavily skewed bucket is spread across all tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    collect_list,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barlens.llm.numbering import with_row_index
from barlens.sources.workspace import (
    build_glob,
    pin,
    create_small_df,
    resolve_store_dir,
)

MAX_LENGTH = 4096
TOKEN_BUDGET = 65_536
BUCKETS = 16

# For vocabularies up to this size, token ids are shuffled as two-byte integers.
_UINT16_LIMIT = 1 << 16


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket boundaries that minimize total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # costs[j] is the minimum total padded size of the sequences with the j shortest lengths.
    costs = np.concatenate([[0], cumulative_counts[1:] * lengths])
    splits = []
    for _ in range(1, min(buckets, len(lengths))):
        split = np.zeros_like(costs)
        next_costs = costs.copy()
        for stop, length in enumerate(lengths, start=1):
            candidate_costs = (
                costs[:stop]
                + (cumulative_counts[stop] - cumulative_counts[:stop]) * length
            )
            split[stop], next_costs[stop] = (
                candidate_costs.argmin(),
                candidate_costs.min(),
            )
        costs = next_costs
        splits.append(split)
    stops = [len(lengths)]
    for split in reversed(splits):
        stops.append(split[stops[-1]])
    return sorted(int(lengths[stop - 1]) for stop in stops if stop)


def plan_batches(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    buckets: int = BUCKETS,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split rows of ``doc_id`` and ``n_tokens`` into sequences and assign each to a batch.

    Returns one row per sequence: ``doc_id``, ``first_token``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. Batches are numbered from 0, and all but the last
    in each bucket are full. Null or non-positive lengths produce no sequences. Duplicate rows and
    rows with a null ``doc_id`` are batched like any other. The columns in ``keep`` are passed
    through.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and buckets positive"
        )
    totals = pin(
        lengths.selectExpr(
            "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total", *keep
        )
    )
    sequences = (
        totals.filter("total > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, total - 1, {max_length})) AS first_token"
        )
        .withColumn("n_tokens", expr(f"least(total - first_token, {max_length})"))
        .select("doc_id", "first_token", "n_tokens", *keep)
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout = create_small_df(
        lengths.sparkSession,
        _compute_batch_layout(
            histogram, optimal_boundaries(histogram, buckets), token_budget
        ),
        "n_tokens long, bucket int, padded_length long, slots long, skipped long, first_batch long",
    )
    order_by = [
        "bucket",
        xxhash64(lit(seed), "doc_id", "first_token"),
        *sequences.columns,
    ]
    return with_row_index(
        sequences.join(broadcast(layout), "n_tokens"), order_by, pin
    ).selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + (index - skipped) DIV slots AS batch_id",
        "int((index - skipped) % slots) AS slot",
    )


def fill_batches(
    plan: DataFrame,
    tokens: DataFrame,
    pad_id: int,
    join_key: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``batch_id``, ``doc_ids``, ``lengths`` and padded ``input_ids`` per planned batch.

    ``tokens`` provides the ``ids`` for each ``join_key``. If a key has several rows, the
    lexicographically smallest array is used; if it has none, the slot is all padding with a length
    of 0. The plan columns in ``keep`` are passed through as arrays with one element per slot.
    """
    sequences_by_key = plan.groupBy(join_key).agg(
        collect_list(struct(*plan.columns)).alias("sequences")
    )
    ids_by_key = tokens.groupBy(join_key).agg(F.min("ids").alias("ids"))
    id_type = tokens.schema["ids"].dataType.elementType.simpleString()
    padding_expr = f"array_repeat({id_type}({pad_id}), int(padded_length) - size(ids))"
    slot_struct = struct("slot", "doc_id", size("ids").alias("length"), "padded", *keep)
    return (
        sequences_by_key.join(ids_by_key, join_key, "left")
        .selectExpr("coalesce(ids, array()) AS whole", "inline(sequences)")
        .withColumn("ids", expr("slice(whole, int(first_token) + 1, int(n_tokens))"))
        .withColumn("padded", expr(f"concat(ids, {padding_expr})"))
        .groupBy("batch_id")
        .agg(sort_array(collect_list(slot_struct)).alias("slots"))
        .selectExpr(
            "batch_id",
            "slots.doc_id AS doc_ids",
            "slots.length AS lengths",
            "slots.padded AS input_ids",
            *(f"slots.{name} AS {name}" for name in keep),
        )
    )


def pack(tokens: DataFrame, pad_id: int, **plan_options: int) -> DataFrame:
    """Plan and fill batches from rows of ``doc_id`` and ``ids``, returning one row per slot.

    Returns the rows of ``plan_batches``, called with ``plan_options``, plus their padded
    ``input_ids``. Rows with a duplicate or null ``doc_id`` keep their own token ids. The tokens are
    materialized once in a new directory under ``spark.checkpoint.dir``, which the result reads.
    """
    spark = tokens.sparkSession
    store_dir = resolve_store_dir(tokens.sparkSession)
    join_key_expr = "struct(doc_id, xxhash64(ids) AS ids_hash) AS owner"
    overflow_expr = f"array_min(ids) < 0 OR array_max(ids) >= {_UINT16_LIMIT} AS wide"
    keyed_tokens = tokens.selectExpr(
        "doc_id", "ids", "size(ids) AS n_tokens", join_key_expr, overflow_expr
    )
    keyed_tokens.write.parquet(f"{store_dir}/ids", compression="zstd")
    stored_tokens = spark.read.schema(keyed_tokens.schema).parquet(
        build_glob(store_dir, "ids")
    )
    plan = plan_batches(stored_tokens, keep=["owner"], **plan_options)
    plan_columns = ("first_token", "bucket", "padded_length")
    fits_uint16 = 0 <= pad_id < _UINT16_LIMIT and stored_tokens.filter("wide").isEmpty()
    id_type, id_offset = ("smallint", _UINT16_LIMIT // 2) if fits_uint16 else ("int", 0)
    shifted_tokens = stored_tokens.selectExpr(
        "owner", f"transform(ids, id -> {id_type}(id - {id_offset})) AS ids"
    )
    batches = fill_batches(
        plan, shifted_tokens, pad_id - id_offset, "owner", plan_columns
    )
    slots = posexplode(arrays_zip("doc_ids", "lengths", "input_ids", *plan_columns))
    return batches.select("batch_id", slots.alias("slot", "held")).selectExpr(
        "held.doc_ids AS doc_id",
        "held.first_token",
        "bigint(held.lengths) AS n_tokens",
        "held.bucket",
        "held.padded_length",
        "batch_id",
        "slot",
        f"transform(held.input_ids, id -> int(id) + {id_offset}) AS input_ids",
    )


def _compute_batch_layout(
    histogram: Mapping[int, int], boundaries: Sequence[int], token_budget: int
) -> Iterator[tuple[int, ...]]:
    """Yield (length, bucket, padded length, batch size, sequence offset, batch offset) tuples."""
    seq_offset = batch_offset = 0
    for bucket, padded_length in enumerate(boundaries):
        bucket_lengths = [
            length for length in histogram if bisect_left(boundaries, length) == bucket
        ]
        batch_size, count = token_budget // padded_length, sum(
            histogram[n] for n in bucket_lengths
        )
        yield from (
            (n, bucket, padded_length, batch_size, seq_offset, batch_offset)
            for n in bucket_lengths
        )
        seq_offset, batch_offset = (
            seq_offset + count,
            batch_offset + (count + batch_size - 1) // batch_size,
        )
