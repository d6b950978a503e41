"""Test exact deduplication against a reference implementation that groups by normalised text."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from barlens.llm.corpus import text_or_empty
from barlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    text_digest,
)
from tests.llm.support import (
    to_multiset,
    make_corpus_df,
    make_edge_case_rows,
    expected_corpus_multiset,
)

ROWS = [
    *((n, "hot" + " \t\n"[n % 3] * (1 + n % 2) + "text") for n in range(300, 100, -1)),
    *((n, f"rare {n // 2}") for n in range(400, 700)),
    *[
        (1, " hot text"),
        (2, "Hot text"),
        (3, "hot text"),
        (None, "hot text"),
        (4, "rare 200"),
    ],
    *make_edge_case_rows(),
]


def expected_rows():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (n, keep_id, len(ids), n == keep_id, sha256(text.encode()).hexdigest())
            for n in ids
        )


@pytest.mark.parametrize("counters", [1, 8, None])
def test_duplicate_groups_are_independent_of_heavy_hitter_detection(spark, counters):
    assert to_multiset(
        find_exact_duplicates(make_corpus_df(spark, ROWS), counters)
    ) == to_multiset(expected_rows())


def test_only_verified_heavy_hitters_are_broadcast(spark):
    docs = make_corpus_df(spark, ROWS, partitions=7)
    digests = docs.select("doc_id", text_digest(text_or_empty(docs)).alias("digest"))
    assert to_multiset(
        find_heavy_hitters(digests, counters=8).drop("digest")
    ) == to_multiset([(101, 201)])


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    kept_ids = {row[0] for row in expected_rows() if row[3]}
    expected = {row for row in ROWS if row[0] in kept_ids} - {(None, "hot text")}
    assert to_multiset(
        drop_exact_duplicates(make_corpus_df(spark, ROWS), 8)
    ) == expected_corpus_multiset(expected)


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
