"""Test quality metrics against a Python reference, and each rule on a text that violates it."""

from __future__ import annotations

import random
from collections import Counter

from barlens.llm.quality import QualityRule, drop_low_quality, quality_report
from tests.llm.support import (
    to_multiset,
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    expected_corpus_multiset,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    n_repeated = len({start + offset for start in starts for offset in range(3)})
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_lines(template, count=12):
    return "\n".join(template.format(prose(n, 8)) for n in range(count))


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "é#", "A ", "\n", "\r\n", "\t", "|", "c\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ] + make_edge_case_rows()
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert to_multiset(
        quality_report(make_corpus_df(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    ) == to_multiset(expected)


def test_each_rule_rejects_violating_text(spark):
    cases = {
        "too_short": prose(1, 49),
        "repeated_phrases": f"{prose(1, 40)} {prose(1, 40)}",
        "word_length": prose(1, 80).replace("a", "a" * 40),
        "symbols": prose(1, 80) + "#" * 9,
        "letterless_words": f"{prose(1, 60)} {' '.join(map(str, range(100, 120)))}",
        "stop_words": prose(1, 80).replace("the", "teh"),
        "repeated_lines": "".join(f"{prose(n, 30)}\n-x\n-x\nxy\n" for n in range(9)),
        "bullet_lines": make_lines("• {}"),
        "ellipsis_lines": make_lines("{}... "),
    }
    report = quality_report(make_corpus_df(spark, list(enumerate(cases.values()))))
    expected = [(doc_id, False, [rule_name]) for doc_id, rule_name in enumerate(cases)]
    assert to_multiset(report.select("doc_id", "kept", "broken_rules")) == to_multiset(
        expected
    )


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    rows = [
        (1, prose(1, 50)),
        (2, prose(2, 80) + "#" * 8),
        (3, prose(3, 81)),
        (4, None),
    ]
    docs = make_corpus_df(spark, rows)
    assert to_multiset(drop_low_quality(docs)) == expected_corpus_multiset(rows[:3])
    assert to_multiset(
        drop_low_quality(docs, [QualityRule("long", "n_words", most=80)])
    ) == expected_corpus_multiset(rows[:2])


def test_plan_splits_text_once_without_python_udfs_or_shuffles(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(quality_report(docs))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"\S+") == 1


def test_empty_input_returns_empty_output(spark):
    assert quality_report(make_corpus_df(spark, [])).isEmpty()
