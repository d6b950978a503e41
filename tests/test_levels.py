"""Tests for level plans with no SQL definition, using ``composite_levels`` on derived bars as the reference."""

from __future__ import annotations

from collections import Counter
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from barlens.operators import swings
from barlens.plans import levels
from barlens.sources.workspace import create_small_df
from tests.support import SqlDefinitions, assert_same


def make_level_definitions(bars, data_dir) -> SqlDefinitions:
    pq.write_table(bars, data_dir / "price_bars.parquet")
    definitions = SqlDefinitions(data_dir)
    definitions.result("composite_levels")
    return definitions


@pytest.fixture(scope="module")
def levels_by_day(odd_dir, tmp_path_factory):
    """Compute point-in-time levels by treating a symbol's history as of each day as its own symbol."""
    histories = SqlDefinitions(odd_dir).query(
        """SELECT b.* REPLACE (day || symbol AS symbol,
                              rank() OVER (ORDER BY load_id, day) AS load_id)
           FROM price_bars b JOIN (SELECT DISTINCT symbol, bar_ts::DATE AS day FROM price_bars)
           USING (symbol) WHERE bar_ts::DATE <= day"""
    )
    return make_level_definitions(
        histories, tmp_path_factory.mktemp("histories")
    ).query(
        """SELECT symbol[11:] AS symbol, symbol[:10]::DATE AS trade_day, * EXCLUDE (symbol)
           FROM composite_levels"""
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_daily_levels_have_no_lookahead_bias(request, session, odd_dir, levels_by_day):
    spark = request.getfixturevalue(session)
    assert_same(levels.daily_level_history(spark, odd_dir), levels_by_day)


def test_fallback_levels_use_only_bars_from_selected_source(spark, odd_dir, tmp_path):
    definitions = SqlDefinitions(odd_dir)
    definitions.result("price_source_fallback")
    selected_bars = definitions.query(
        "SELECT row_number() OVER () AS load_id, * FROM price_source_fallback"
    )
    expected = make_level_definitions(selected_bars, tmp_path).query(
        """SELECT * FROM (SELECT symbol, source, count(*) AS bars FROM price_bars GROUP BY ALL)
           JOIN composite_levels USING (symbol)"""
    )
    assert set(expected["source"].to_pylist()) == {"live", "file", "cache", "history"}
    assert_same(levels.fallback_levels(spark, odd_dir), expected)


def test_hold_rates_are_evaluated_on_next_trading_day(spark, odd_dir, levels_by_day):
    definitions = SqlDefinitions(odd_dir)
    definitions.result("bar_history_merge")
    daily_ranges = definitions.query(
        """SELECT symbol, bar_ts::DATE AS trade_day, max(high) AS high, min(low) AS low
           FROM bar_history_merge GROUP BY ALL"""
    )
    days = levels_by_day.join(daily_ranges, ["symbol", "trade_day"]).sort_by(
        "trade_day"
    )
    expected = Counter()
    for _, symbol_days in groupby(
        days.sort_by("symbol").to_pylist(), itemgetter("symbol")
    ):
        for day, next_day in pairwise(symbol_days):
            for side, sign, price_col in (
                ("support", 1, "low"),
                ("resistance", -1, "high"),
            ):
                level = day[f"composite_{side}"]
                group_key = (side, day[f"{side}_strength"])
                if level is not None and sign * (day["close"] - level) > 0:
                    reached = sign * (next_day[price_col] - level) <= 0
                    expected[*group_key, "levels"] += 1
                    expected[*group_key, "reached"] += reached
                    expected[*group_key, "held"] += (
                        reached and sign * (next_day["close"] - level) > 0
                    )
    actual = {
        (row.side, row.strength, metric): row[metric]
        for row in levels.level_hold_rates(spark, odd_dir).collect()
        for metric in ("levels", "reached", "held")
    }
    assert actual == expected


def test_nearby_prices_cluster_transitively_but_not_all_count_as_touches(spark):
    prices = [50.0, 100.0, 100.25, 100.5, 100.75, 101.0, 200.0]
    schema = (
        "symbol string, support_swings array<double>, resistance_swings array<double>"
    )
    clusters_df = swings.compute_level_clusters(
        create_small_df(spark, [("A", prices, [])], schema)
    )
    assert [tuple(row) for row in clusters_df.collect()] == [
        ("A", "support", 1, 100.5, 5, 3),
        ("A", "support", 2, 50.0, 1, 1),
        ("A", "support", 3, 200.0, 1, 1),
    ]
