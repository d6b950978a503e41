"""Test the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from barlens.llm.line_dedup import remove_repeated_lines
from barlens.llm.scratch import ScratchDirectory
from barlens.llm.suffix_array import suffix_array
from barlens.sources.workspace import create_small_df
from tests.llm.support import (
    to_multiset,
    make_corpus_df,
    make_edge_case_rows,
    prose,
    expected_corpus_multiset,
)


def random_sequences(seed, alphabet):
    """Generate short sequences, periodic sequences and edited copies of a long sequence."""
    rng = random.Random(seed)
    base = rng.choices(alphabet, k=45)
    edited = [
        [*base[:i], rng.choice(alphabet), *base[i + 1 :]] for i in (3, 20, 21, 44)
    ]
    short = [rng.choices(alphabet, k=rng.randint(1, 9)) for _ in range(25)]
    sequences = [
        *short,
        *edited,
        base,
        base,
        base[7:39],
        alphabet[:1] * 19,
        alphabet[:2] * 8,
    ]
    return rng.sample(sequences, len(sequences))


def test_suffix_array_and_lcp_match_brute_force(scattered):
    rows, suffixes = [], []
    for sequence in random_sequences(3, [5, 0, 9]):
        start = len(rows)
        rows += [
            (start + i, start + len(sequence), symbol)
            for i, symbol in enumerate(sequence)
        ]
        suffixes += [(sequence[i:], start + i) for i in range(len(sequence))]
    adjacent = enumerate(pairwise([([], None), *sorted(suffixes)]))
    expected = [
        (rank, pos, len(commonprefix([a, b]))) for rank, ((a, _), (b, pos)) in adjacent
    ]
    symbols = create_small_df(scattered, rows, "position long, end long, symbol long")
    with ScratchDirectory(scattered) as scratch:
        assert to_multiset(suffix_array(symbols, scratch)) == to_multiset(expected)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 12), (6, 17)])
def test_removes_only_later_occurrences_of_runs_meeting_threshold(
    scattered, min_lines, min_chars
):
    alphabet = [
        letter * length for length, letter in enumerate("abcdefghijklm", start=1)
    ]
    documents = random_sequences(min_lines, alphabet)

    def compute_expected(boilerplate):
        seen, rows = set(), []
        for doc_id, lines in enumerate(documents):
            removed_indices = set()
            for start in range(len(lines)):
                for run in (
                    tuple(lines[start:stop])
                    for stop in range(start + 1, len(lines) + 1)
                ):
                    is_long = len(run) >= min_lines or len("".join(run)) >= min_chars
                    if run in seen and (is_long or boilerplate.intersection(run)):
                        removed_indices.update(range(start, start + len(run)))
                    seen.add(run)
            kept_text = "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
            rows.append((doc_id, kept_text, len(removed_indices)))
        return to_multiset(rows)

    frequent_lines = {
        line for line in alphabet if sum(line in lines for lines in documents) >= 5
    }
    docs = make_corpus_df(scattered, list(enumerate(map("\n".join, documents))))
    deduped = remove_repeated_lines(docs, min_lines, min_chars)
    assert to_multiset(
        deduped.select("doc_id", "text", "n_removed_lines")
    ) == compute_expected(frequent_lines)
    runs_only = remove_repeated_lines(docs, min_lines, min_chars, len(documents) + 1)
    assert to_multiset(
        runs_only.select("doc_id", "text", "n_removed_lines")
    ) == compute_expected(set())


def test_handles_blank_lines_edge_cases_and_extra_columns(spark):
    passage, other = prose(1, 60), prose(2, 60)
    expected_by_row = {
        (2, f"Intro\n  {passage}\r\n\n \nown\n\nAmen"): "Intro\nown\n\nAmen",
        (3, f"{passage}\nAmen\n\nend"): "",
        (4, "first\nAmen\nend\nlast"): "first\nlast",
    }
    unchanged = [
        (1, f"{passage}\nAmen\n\nend"),
        (None, passage),
        (5, other),
        (5, "else"),
        *make_edge_case_rows(),
    ]
    deduped = remove_repeated_lines(
        make_corpus_df(spark, [*expected_by_row, *unchanged])
    )
    changed = [(doc_id, text) for (doc_id, _), text in expected_by_row.items()]
    assert to_multiset(
        deduped.drop("n_removed_lines", "removed_runs")
    ) == expected_corpus_multiset([*changed, *unchanged])
    runs = deduped.filter("n_removed_lines > 0").select("doc_id", "removed_runs")
    assert to_multiset(runs) == to_multiset(
        [(2, [(1, 1)]), (3, [(0, 3)]), (4, [(1, 2)])]
    )


def test_removes_short_boilerplate_and_keeps_coincidental_repeats(spark):
    boilerplate = {"All rights reserved.": 5, "Read more": 7, "Advertisement": 31}
    coincidental = {"So it was.": 4, "Not yet.": 6, "Yes.": 30}
    rows, expected = [], []
    for line, doc_count in (boilerplate | coincidental).items():
        for occurrence in range(doc_count):
            doc_id, unique_line = len(rows), prose(len(rows), 8)
            rows.append((doc_id, f"{unique_line}\n{line}"))
            expected.append(
                (doc_id, unique_line)
                if occurrence and line in boilerplate
                else rows[-1]
            )
    repetitive_row = (
        100,
        "\n".join(f"verse {number}\nand so on" for number in range(9)),
    )
    unchanged = [
        *[repetitive_row] * 6,
        *((doc_id, f"text {doc_id}") for doc_id in range(101, 3060)),
    ]
    deduped = remove_repeated_lines(make_corpus_df(spark, rows + unchanged))
    assert to_multiset(deduped.select("doc_id", "text")) == to_multiset(
        expected + unchanged
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(make_corpus_df(spark, [])).isEmpty()
