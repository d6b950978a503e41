"""Tests for the physical plan properties required for performance at scale."""

from __future__ import annotations

import re

import pytest

from barlens.plans.catalog import PLANS


@pytest.fixture
def explain(spark, sample_dir, capsys):
    def capture_plan(name: str, session=spark) -> str:
        PLANS[name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_hot_segments_are_shuffled_once(explain, strained):
    plan = explain("commodity_channel_index", strained)
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, _segment", plan)) == 1


def test_segment_state_is_propagated_by_broadcast_join(explain, strained):
    operators = get_plan_operators(explain("average_directional_index", strained))
    assert (
        operators.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in operators
    )


def test_daily_levels_materialize_only_aggregates_and_rescan_bars_once(explain):
    plan = explain("daily_level_history")
    materialized_outputs = re.findall(r"Scan ExistingRDD\nOutput \[\d+\]: (.*)", plan)
    assert materialized_outputs and not any(
        "bar_ts" in columns for columns in materialized_outputs
    )
    assert plan.count("ReadSchema") == 1


def test_old_bars_are_dropped_before_shuffle(explain):
    operators = get_plan_operators(explain("recent_bars"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_bar_sentiment_avoids_nested_loop_join(explain):
    assert "BroadcastNestedLoopJoin" not in get_plan_operators(explain("bar_sentiment"))


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain("model_calibration")
    assert re.search(r"PushedFilters: .*In\(outcome", plan)
    assert "symbol" not in re.search("ReadSchema: .*", plan)[0]


def test_run_times_are_deduplicated_before_single_partition_stage(explain):
    plan = explain("bar_sentiment")
    upstream_operators = get_plan_operators(
        plan[: plan.index("Arguments: SinglePartition")]
    )
    assert upstream_operators[-4:] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
    ]
