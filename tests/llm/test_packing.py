"""Test length bucket boundaries against an exhaustive search, and verify the resulting batches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barlens.llm.packing import fill_batches, optimal_boundaries, pack, plan_batches
from barlens.sources.workspace import create_small_df
from tests.llm.support import to_multiset

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, buckets)
    assert len(boundaries) <= buckets
    min_padded_size = min(
        padded_size(histogram, [*candidate, longest]) for candidate in candidates
    )
    assert padded_size(histogram, boundaries) == min_padded_size


def test_plan_assigns_each_token_once_and_fills_batches(spark, scattered):
    rng = random.Random(8)
    rows = [
        *((n, rng.randint(1, 150)) for n in range(300)),
        *((n, 20) for n in range(300, 600)),
    ]
    rows += [
        (600, 50_000),
        (601, 0),
        (602, -3),
        (603, None),
        (None, 5),
        (7, 64),
        (7, 64),
    ]

    def build_plan(session):
        lengths = create_small_df(session, rows, LENGTHS_SCHEMA).repartition(3)
        with_conflicting_cols = lengths.withColumns({"bucket": lit(0), "index": lit(0)})
        return plan_batches(
            with_conflicting_cols, max_length=64, token_budget=200, buckets=4
        )

    plan = build_plan(scattered).collect()
    assert to_multiset(plan) == to_multiset(build_plan(spark))
    chunks = [
        (n, pos, min(64, size - pos))
        for n, size in rows
        for pos in range(0, size or 0, 64)
    ]
    assert to_multiset(row[:3] for row in plan) == to_multiset(chunks)
    histogram = Counter(size for *_, size in chunks)
    min_padded_size = padded_size(histogram, optimal_boundaries(histogram, 4))
    assert sum(row.padded_length for row in plan) == min_padded_size

    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    last_batch_by_length = {length: batch_id for batch_id, length in sorted(batches)}
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 200
        assert len(slots) == 200 // length or batch_id == last_batch_by_length[length]


def test_batches_contain_token_ids_and_padding(spark):
    rows = [(1, [11, 12, 13, 14, 15]), (2, [21, 22]), (2, [21, 22])]
    tokens = create_small_df(spark, rows, "doc_id long, ids array<int>")
    plan = plan_batches(
        create_small_df(spark, [(1, 5), (2, 2), (3, 4)], LENGTHS_SCHEMA), 4, 8, 2
    )
    batches = fill_batches(plan, tokens, pad_id=0).collect()
    slots = [(batch.batch_id, *slot) for batch in batches for slot in zip(*batch[1:])]
    short_slots = [(0, 1, 1, [15, 0]), (0, 2, 2, [21, 22])]
    long_slots = [(1, 1, 4, [11, 12, 13, 14])]
    assert to_multiset(slots) == to_multiset(
        [*short_slots, *long_slots, (1, 3, 0, [0, 0, 0, 0])]
    )


def test_pack_preserves_tokens_for_duplicate_and_null_doc_ids(scattered):
    rows = [(1, [11, 12, 13, 14, 15]), (2, [21, 22]), (2, [21, 22]), (2, [23, 24, 25])]
    rows += [(None, [31, 32]), (None, [33, 34])]
    tokens = create_small_df(scattered, rows, "doc_id long, ids array<int>")
    settings = {"max_length": 4, "token_budget": 8, "buckets": 2}
    slots = pack(tokens, pad_id=0, **settings).collect()
    expected = [
        (1, [11, 12, 13, 14]),
        (1, [15, 0]),
        *rows[1:3],
        (2, [23, 24, 25, 0]),
        *rows[4:],
    ]
    assert to_multiset((slot.doc_id, slot.input_ids) for slot in slots) == to_multiset(
        expected
    )
    plan = plan_batches(
        tokens.selectExpr("doc_id", "size(ids) AS n_tokens"), **settings
    )
    assert to_multiset(slot[:-1] for slot in slots) == to_multiset(plan)


def test_pack_preserves_token_ids_at_and_above_uint16_max(spark):
    for ids in ([0, 32_768, 65_535], [0, 65_536]):
        tokens = create_small_df(spark, [(1, ids)], "doc_id long, ids array<int>")
        assert pack(tokens, pad_id=0).first().input_ids == ids


def test_empty_input_returns_no_batches(spark):
    assert plan_batches(create_small_df(spark, [], LENGTHS_SCHEMA)).isEmpty()
