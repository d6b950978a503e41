"""Tests that the decision threshold, keyword list and cache TTL parameters affect plan results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from barlens.plans import monitoring, news
from tests.odd_tables import LEXICON, START
from tests.support import write_table


def test_higher_threshold_reduces_true_positives(spark, tmp_path):
    scores = [
        (n, 1, "A", START, [1 - p_up, p_up], 1)
        for n, p_up in enumerate([0.25, 0.5, 0.75])
    ]
    write_table(tmp_path, "model_scores", scores)
    results = (
        monitoring.model_evaluation(spark, str(tmp_path), threshold=t)
        for t in (0.5, 0.75)
    )
    assert [result.first().tp for result in results] == [2, 1]


@pytest.fixture
def news_dir(tmp_path):
    """Write synthetic news: two successful runs an hour apart and a failed run seven hours later."""
    searches = [
        (0, "market", "good"),
        (0, "oil", "bad"),
        (1, "market", "good"),
        (8, "oil", None),
    ]
    rows = [
        (
            n,
            START + timedelta(hours=hour),
            keyword,
            "Wire",
            200,
            text and [{"description": text}],
        )
        for n, (hour, keyword, text) in enumerate(searches)
    ]
    write_table(tmp_path, "news_fetches", rows)
    write_table(tmp_path, "word_lexicon", LEXICON)
    return str(tmp_path)


def test_keywords_and_cache_ttl_affect_sentiment(spark, news_dir):
    def summarize_runs(**kwargs):
        rows = sorted(news.market_sentiment(spark, news_dir, **kwargs).collect())
        return [(row.status, row.sentiment > 0) for row in rows[:2]]

    assert summarize_runs() == [("fresh", False), ("cached", False)]
    assert summarize_runs(keywords=["market"]) == [("fresh", True), ("cached", True)]
    assert summarize_runs(cache_hours=1) == [("fresh", False), ("fresh", True)]


@pytest.mark.parametrize(
    ("first", "fetches"), [("market", {6: 0, 0: 2}), ("oil", {6: 1, 0: 1})]
)
def test_failed_run_falls_back_to_archive_for_first_keyword(
    spark, news_dir, first, fetches
):
    runs_df = news.sentiment_archive_fallback(
        spark, news_dir, keywords=[first, "market", "oil"]
    )
    archived_df = runs_df.filter("status = 'archive'").select("cache_hours", "fetch_id")
    assert dict(archived_df.collect()) == fetches
