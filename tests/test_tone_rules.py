"""Tests for each sentiment scoring rule, using synthetic text with hand-computed valence sums."""

from __future__ import annotations

import math

import pytest

from barlens.operators import articles
from barlens.operators.tone_rules import score_with_full_rules
from barlens.plans.news import article_sentiment_full_rules
from barlens.sources.workspace import create_small_df
from tests.odd_tables import LEXICON
from tests.support import SqlDefinitions, assert_same, make_input_df

GOOD, BAD, GAIN, NO = 1.9, -2.5, 2.4, -1.2
VALENCE_SUMS = {
    "results": 0,
    " ": 0,
    "good": GOOD,
    "gains": GAIN,
    "very good": GOOD + 0.293,
    "very much too bad": BAD - 0.293 * 0.9,
    "not good": GOOD * -0.74,
    "isn’t very good": (GOOD + 0.293) * -0.74,
    "no": NO,
    "no good": GOOD * -0.74,
    "never so good": GOOD * 1.25,
    "without doubt good": GOOD,
    "least good": GOOD * -0.74,
    "at least good": GOOD,
    "kind of good": GOOD - 0.293,
    "good but bad": GOOD * 0.5 + BAD * 1.5,
    "results were GOOD": GOOD + 0.733,
    "results were VERY bad": BAD - 0.293 - 0.733,
    "RESULTS WERE GOOD": GOOD,
    "bad!!!!!!": BAD - 4 * 0.292,
    "good?": GOOD,
    "good???": GOOD + 3 * 0.18,
    "good????": GOOD + 0.96,
    "results!!": 0,
    "a bad ass quarter": 1.5,
    "the kiss of death": -1.5,
    "did not cut the mustard": 2.0 * -0.74,
}


def make_articles_df(spark, texts):
    rows = [(1, article_no, text) for article_no, text in enumerate(texts)]
    return create_small_df(
        spark, rows, "fetch_id bigint, article_no int, description string"
    )


@pytest.fixture(scope="module")
def tones(spark):
    scored_df = score_with_full_rules(
        make_articles_df(spark, VALENCE_SUMS),
        make_input_df(spark, "word_lexicon", LEXICON),
    )
    return dict(zip(VALENCE_SUMS, sorted(scored_df.collect()), strict=True))


@pytest.mark.parametrize(("text", "total"), VALENCE_SUMS.items())
def test_compound_score_matches_normalized_valence_sum(tones, text, total):
    assert tones[text].compound == pytest.approx(total / math.sqrt(total**2 + 15))


def test_idioms_of_any_length_are_scored_by_longest_match(spark):
    idioms = {"upbeat": 1.0, "a good": 0.5, "good deal": 2.0, "a good deal worse": -3.0}
    idioms |= {"deal worse": -1.0, "far from upbeat about the results": -1.5}
    valence_sums = {
        "very upbeat": 1.0 + 0.293,
        "no upbeat results": 1.0 * -0.74,
        "good deal": 2.0,
        "results were a good deal worse": -3.0,
        "far from upbeat about the results": -1.5,
        "far from upbeat about the": 1.0,
    }
    idioms_df = create_small_df(spark, idioms.items(), "phrase string, valence double")
    scored_df = score_with_full_rules(
        make_articles_df(spark, valence_sums),
        make_input_df(spark, "word_lexicon", LEXICON),
        idioms_df,
    )
    expected = [total / math.sqrt(total**2 + 15) for total in valence_sums.values()]
    assert [row.compound for row in sorted(scored_df.collect())] == pytest.approx(
        expected
    )


def test_sentiment_proportions_weight_scored_and_neutral_words(tones):
    scores = tones["good but bad"]
    weights = [1 + GOOD * 0.5, 1, 1 - BAD * 1.5]
    proportions = [weight / sum(weights) for weight in weights]
    assert [scores.positive, scores.neutral, scores.negative] == pytest.approx(
        proportions
    )


def test_every_article_with_description_has_bounded_compound_score(spark, odd_dir):
    scores = article_sentiment_full_rules(spark, odd_dir).toArrow()
    keys = list(articles.ARTICLE_KEY)
    assert_same(
        scores.select(keys),
        SqlDefinitions(odd_dir).result("article_weights").select(keys),
    )
    assert all(-1 <= score <= 1 for score in scores["compound"].to_pylist())


def test_long_text_is_scored_without_truncation(spark):
    long_text_df = make_articles_df(spark, ["results " * 50_000 + "bad"])
    [row] = articles.tones(
        long_text_df, make_input_df(spark, "word_lexicon", LEXICON)
    ).collect()
    assert row.scored_words == 1 and row.compound < 0
