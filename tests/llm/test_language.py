"""Test language profiles against a reference implementation, and predictions on edge cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from barlens.llm.kernels.hypervectors import HypervectorEncoder
from barlens.llm.language import LanguageModel
from barlens.sources.workspace import create_small_df
from tests.llm.support import to_multiset, make_corpus_df, make_edge_case_rows

SAMPLES = [
    (
        "en",
        "the weather is fine and the children are playing with their friends in the garden",
    ),
    (
        "de",
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten",
    ),
    ("ru", "погода хорошая и дети играют со своими друзьями в саду"),
    *[(None, "unlabelled"), ("xx", None), ("yy", "123")],
]


def fit_language_model(spark, samples):
    return LanguageModel.fit(
        create_small_df(spark, samples, "lang string, text string").repartition(3)
    )


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    encoder = HypervectorEncoder(dimensions=100, seed=3)
    text = " aaaaaa né b "

    def encode_char(char, shift):
        return np.roll(
            1 - 2 * np.random.default_rng([3, ord(char)]).integers(2, size=100), shift
        )

    trigram_counts = Counter(zip(text, text[1:], text[2:]))
    trigram_vectors = (
        round(count**0.5) * encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
        for (a, b, c), count in trigram_counts.items()
    )
    assert encoder.profiles(["", "AAAaaa, 12 NÉ\nb"]).tolist() == [
        [0] * 100,
        sum(trigram_vectors).tolist(),
    ]


def test_predicts_unseen_sentences_and_edge_cases(spark):
    unseen = [
        (1, "they are in the house"),
        (2, "die Freunde sind schön"),
        (3, "дети в саду"),
    ]
    rows = [*unseen, *make_edge_case_rows()]
    predictions = (
        fit_language_model(spark, SAMPLES)
        .predict(make_corpus_df(spark, rows))
        .collect()
    )
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[n].lang_pred for n in (1, 2, 3)] == ["en", "de", "ru"]
    for doc_id, text in rows:
        if any(map(str.isalpha, text or "")):
            assert (
                by_id[doc_id].lang_pred in ("en", "de", "ru")
                and 0 <= by_id[doc_id].score <= 1
            )
        else:
            assert by_id[doc_id][1:] == ("und", 0)


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(spark, [("b", "same text"), ("a", "same text")])
    assert model.predict(make_corpus_df(spark, [(1, "same")])).first().lang_pred == "a"


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(make_corpus_df(spark, []).withColumn("lang", lit("en")))
    assert to_multiset(
        model.predict(make_corpus_df(spark, [(1, "words")]))
    ) == to_multiset([(1, "und", 0)])
    assert model.predict(make_corpus_df(spark, [])).isEmpty()
