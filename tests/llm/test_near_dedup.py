"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from barlens.llm.components import connected_components
from barlens.llm.kernels.minhash import MinHash
from barlens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from barlens.llm.scratch import ScratchDirectory
from barlens.sources.workspace import create_small_df
from tests.llm.support import (
    to_multiset,
    make_corpus_df,
    make_edge_case_rows,
    prose,
    expected_corpus_multiset,
)


def find_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_near_dedup(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1))
        return {b" ".join(words[i : i + shingle_size]) for i in starts if words}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(eligible, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    roots = find_connected_components(edges)
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 150)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges_df = create_small_df(
        spark, [*edges, *edges[:5], (500, 500), (501, None)], "a long, b long"
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    with ScratchDirectory(spark) as scratch:
        assert to_multiset(connected_components(edges_df, scratch)) == to_multiset(
            expected
        )


def test_duplicate_groups_match_brute_force(scattered):
    rng = random.Random(5)
    base = prose(1, 120)
    passage = prose(2, 70)
    edit_chain = [prose(3, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *edit_chain,
        *(apply_random_edits(base, rng.randint(0, 4), rng) for _ in range(60)),
    ]
    texts += [f"{passage} {prose(100 + n, rng.randint(3, 40))}" for n in range(40)]
    texts += [
        prose(6, 13),
        prose(6, 11),
        prose(7, 102),
        prose(7, 82),
        "ONE",
        "É one",
        "é one",
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, base),
        *make_edge_case_rows(),
    ]
    rows += [
        (2000, prose(8, 30)),
        (2000, prose(9, 30)),
        (1999, prose(8, 31)),
        (2001, prose(9, 31)),
    ]
    actual = find_near_duplicates(
        make_corpus_df(scattered, rows), MinHash(shingle_words=4)
    )
    assert to_multiset(actual) == to_multiset(brute_force_near_dedup(rows, 4))


def test_finds_duplicates_in_buckets_with_dissimilar_first_member(spark):
    """Each shingle is also a document with a low ID, so it sorts first in all its LSH buckets."""
    rng, base = random.Random(6), prose(1, 60)
    words = base.split()
    shingle_docs = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
    spans = {(rng.randrange(25), rng.randrange(35, 61)) for _ in range(25)}
    excerpts = [" ".join(words[start:stop]) for start, stop in sorted(spans)]
    rows = list(enumerate(shingle_docs + excerpts))
    expected = brute_force_near_dedup(rows, 5)
    actual = find_near_duplicates(
        make_corpus_df(spark, rows), MinHash(bands=16, rows=1), tile_shingles=4000
    )
    assert (
        to_multiset(actual) == to_multiset(expected)
        and sum(not kept for *_, kept in expected) > 10
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=500)
    texts = prose(1, 1004).encode(), prose(1, 704).encode()
    a, b = (
        np.frombuffer(minhash.signature(minhash.shingle_hashes(text)), "<u2")
        for text in texts
    )
    assert (a == b).mean() == pytest.approx(0.7, abs=0.04)


def test_drop_near_duplicates_preserves_all_columns(spark):
    rows = [(1, prose(1, 100)), (3, None), (None, prose(1, 100)), (2, prose(1, 99))]
    assert to_multiset(
        drop_near_duplicates(make_corpus_df(spark, rows))
    ) == expected_corpus_multiset(rows[:3])


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).isEmpty()
