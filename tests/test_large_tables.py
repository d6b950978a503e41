"""Tests that large tables scale by task count rather than task size, with unchanged results."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from barlens.kernels import decay
from barlens.ml.dataset import labelled_bars, price_features
from barlens.operators.indicators import obv
from barlens.plans.catalog import PLANS
from barlens.plans.inputs import read_bars
from barlens.settings import TASK_ROWS
from tests.support import SqlDefinitions, assert_same, create_session_with_settings


@pytest.fixture(scope="module")
def tasks(spark):
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def crowded(spark, odd_dir, tasks):
    """Return a session that processes bars in three task waves, with AQE and broadcasts disabled."""
    settings = {
        TASK_ROWS: read_bars(spark, odd_dir).count() // tasks + 1,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.barlens.maxBroadcastBytes": -1,
    }
    return create_session_with_settings(spark, settings)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_partition_counts(plan: str, *keys: str) -> set[int]:
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return set(map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)))


def test_buffer_batches_consumes_all_input_before_yielding(monkeypatch):
    monkeypatch.setattr(decay, "_SPOOL_BYTES", 100)
    batches = [pa.record_batch({"close": [1.5 * n, None]}) for n in range(5)]
    input_iter = iter(batches)
    buffered = decay.buffer_batches(input_iter)
    first_batch = next(buffered)
    assert not list(input_iter) and [first_batch, *buffered] == batches
    assert not list(decay.buffer_batches(input_iter))


def test_daily_levels_use_bounded_partitions(spark, crowded, odd_dir, tasks, explain):
    history_df = PLANS["daily_level_history"](crowded, odd_dir)
    plan = explain(history_df)
    assert get_shuffle_partition_counts(plan, "symbol", "_segment") == {tasks}
    assert (
        tasks in get_shuffle_partition_counts(plan, "symbol")
        and ", Partial" not in plan
    )
    assert_same(history_df, PLANS["daily_level_history"](spark, odd_dir))


def test_bar_level_join_uses_bounded_partitions(
    spark, crowded, odd_dir, tasks, explain
):
    breakouts_df = PLANS["level_breakouts"](crowded, odd_dir)
    assert get_shuffle_partition_counts(explain(breakouts_df), "_day", "_segment") == {
        tasks
    }
    assert_same(breakouts_df, PLANS["level_breakouts"](spark, odd_dir))


def test_bar_corrections_use_bounded_partitions(
    spark, crowded, odd_dir, tasks, explain
):
    rates_df = PLANS["level_hold_rates"](crowded, odd_dir)
    assert get_shuffle_partition_counts(explain(rates_df), "symbol", "bar_ts") == {
        tasks
    }
    assert_same(rates_df, PLANS["level_hold_rates"](spark, odd_dir))


def test_feature_running_sum_and_forward_fill_share_one_window(
    crowded, odd_dir, tasks, explain
):
    plan = explain(labelled_bars(read_bars(crowded, odd_dir), price_features()))
    assert get_shuffle_partition_counts(plan, "symbol") == {tasks}
    assert any(
        "sum(_obv" in line and "last(_moved_at" in line for line in plan.splitlines()
    )


def test_quality_report_shuffles_bars_once_into_bounded_partitions(
    crowded, odd_dir, tasks, explain
):
    report_df = PLANS["bar_quality_report"](crowded, odd_dir)
    plan = explain(report_df)
    assert get_shuffle_partition_counts(plan, "symbol", "bar_ts", "untimed") == {tasks}
    assert plan.count("Exchange") == 2
    assert_same(report_df, SqlDefinitions(odd_dir).result("bar_quality_report"))


def max_files_per_partition(store: str, revision: int) -> int:
    files = Path(store).glob(f"*/indicators/*/revision={revision}/**/*.parquet")
    return max(Counter(file.parent for file in files).values())


def test_large_initial_load_is_written_in_parallel(crowded, odd_dir, store):
    latest_df = PLANS["stream_indicators"](crowded, odd_dir, store)
    assert_same(latest_df, SqlDefinitions(odd_dir).result("stream_indicators"))
    assert max_files_per_partition(store, revision=1) > 1
