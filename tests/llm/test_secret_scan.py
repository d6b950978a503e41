"""Test secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barlens.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value
from barlens.llm.secret_scan import (
    RANDOM_KIND,
    compute_p_value_thresholds,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    to_multiset,
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    expected_corpus_multiset,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KEY = "".join(random.Random(1).choices(ALPHABETS["base62"], k=32))
NOT_SECRETS = """
    internationalisations Donaudampfschifffahrtsgesellschaft state-of-the-art-results-2024
    AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_REQUEST 1234567890123456789012
    usr/local/lib/python3/site-packages 123e4567-e89b-12d3-a456-426614174000
    ABCDEFGHIJKLMNOPQRSTUVWXYZ012345 xY1xY1xY1xY1xY1xY1xY1xY1 getElementsByTagNameAndClass
""".split()


def find_pattern_spans(text):
    patterns = (
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, regex, group, min_length) in enumerate(patterns)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_keys(count, seed=0):
    rng = random.Random(seed)
    alphabets = list(ALPHABETS.values())
    keys = (
        rng.choices(rng.choice(alphabets), k=rng.randint(24, 70)) for _ in range(count)
    )
    return list(map("".join, keys))


def test_known_pattern_spans_match_python_reference(spark):
    rng = random.Random(2)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["abc12", "0123456789abcdef", "ZXCVBNM12345", "token=token = abcdefg"]
    rows = [
        (n, "".join(rng.choices(parts, k=40))) for n in range(200)
    ] + make_edge_case_rows()
    rows.append((500, "é secret=abcdef " * 20_000))
    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    actual = find_secrets(make_corpus_df(spark, rows)).select("doc_id", pattern_spans)
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_pattern_spans(text)) for doc_id, text in rows
    )


def test_detects_random_keys_and_ignores_non_secrets(spark):
    keys = [*random_keys(300), f"ghp_{KEY}", f"{KEY[:-1]}/=="]
    rows = list(enumerate(f"é😀 ({token}) more" for token in [*keys, *NOT_SECRETS * 5]))
    spans = dict(find_secrets(make_corpus_df(spark, rows)).collect())
    detected = [
        [span[1:] for span in spans[n]] == [(4, 4 + len(key))]
        for n, key in enumerate(keys)
    ]
    assert sum(detected) >= 0.97 * len(keys) and all(detected[-2:])
    assert not [text for doc_id, text in rows[len(keys) :] if spans[doc_id]]


def test_distinguishes_short_seeds_and_single_case_keys_from_long_words(spark):
    rng = random.Random(3)
    alphabets = (ALPHABETS["base32"], ascii_lowercase, ascii_uppercase)
    key_formats = [
        (alphabet, length) for alphabet in alphabets for length in (16, 20, 40)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats * 40
    ]
    words = """
        responsibilities MISUNDERSTANDING counterrevolutionaries anticonstitutionnellement
        GESCHWINDIGKEITSBEGRENZUNG desafortunadamente once-in-a-lifetime-opportunity
        aaaaaaaaaaaaaaaaaaaa ------------------------x
    """.split()
    redacted = redact_secrets(make_corpus_df(spark, list(enumerate(keys + words * 5))))
    unredacted = [row.text for row in redacted.collect() if row.text != "[SECRET]"]
    assert sum(text in keys for text in unredacted) <= 0.03 * len(keys)
    assert sorted(text for text in unredacted if text not in keys) == sorted(words * 5)


def compute_p_values(spark, tokens):
    encoding = infer_encoding(col("text"))
    docs = make_corpus_df(spark, list(enumerate(tokens)))
    return docs.select(
        "text", encoding, randomness_p_value(col("text"), encoding)
    ).collect()


def test_random_key_p_values_are_approximately_uniform(spark):
    p_values = [p for _, _, p in compute_p_values(spark, random_keys(2000))]
    for alpha, tolerance in ((0.01, 0.015), (0.1, 0.04), (0.5, 0.06)):
        assert sum(p <= alpha for p in p_values) / len(p_values) == pytest.approx(
            alpha, abs=tolerance
        )


def test_thresholds_match_benjamini_hochberg_per_stratum(spark):
    tokens = [
        key + "a1" * (1 + n % 9)
        for n, key in enumerate(random_keys(600))
        if key.isalnum()
    ]
    strata, fdr = defaultdict(list), 0.1
    for token, encoding, p in compute_p_values(spark, tokens):
        strata[f"{encoding}:{len(token).bit_length() - 1}"].append(p)
    thresholds = compute_p_value_thresholds(
        make_corpus_df(spark, list(enumerate(tokens))), fdr
    )
    assert len(set(thresholds.values())) > 3
    for stratum, p_values in strata.items():
        ranked = enumerate(sorted(p_values), start=1)
        n_rejected = max(
            (k for k, p in ranked if p <= fdr * k / len(p_values)), default=0
        )
        assert sum(p <= thresholds.get(stratum, 0) for p in p_values) == n_rejected


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f"\ufeff😀 token = {'ab12' * 8} é {KEY}.": "\ufeff😀 [SECRET] é [SECRET].",
        f"AKIA{'Q7' * 8}": "[SECRET]",
        "secret=abcdef " * 20_000: "[SECRET] " * 20_000,
    }
    docs = make_corpus_df(spark, [*enumerate(cases), *make_edge_case_rows()])
    assert to_multiset(redact_secrets(docs)) == expected_corpus_multiset(
        [*enumerate(cases.values()), *make_edge_case_rows()]
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_physical_plan(
        find_secrets(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_input_returns_empty_output(spark):
    assert find_secrets(make_corpus_df(spark, [])).isEmpty()
