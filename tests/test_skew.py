"""Hot keys are detected and distributed across tasks, with results matching plain Spark."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from barlens.operators.latest import latest_n_per_key
from barlens.operators.segments import POSITION_COLUMN, Segments, segment_window
from barlens.operators.skew import (
    SEGMENTS_PER_TASK,
    HotKeys,
    is_broadcastable,
    join_lookup,
)
from barlens.settings import MAX_BROADCAST_BYTES, task_count
from tests.support import assert_same, create_session_with_settings

ROWS = 6_000


@pytest.fixture(scope="module")
def rows(strained):
    """Skewed data: one key with a third of the rows, one with a sixth, and many small keys."""
    return strained.range(ROWS, numPartitions=3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN -2 ELSE id % 500 END AS owner",
        "id * id AS time",
        "if(id % 900 < 3, id, NULL) AS rare",
        "id % 7 AS amount",
    )


def test_only_oversized_keys_are_hot(rows):
    assert set(HotKeys.find(rows, "owner").segments) == {-1, -2}


def test_uniformly_distributed_keys_are_not_hot(strained):
    num_keys = 2 * SEGMENTS_PER_TASK * task_count(strained)
    uniform_df = strained.range(num_keys * 1_000).selectExpr(
        f"id % {num_keys} AS owner"
    )
    assert not HotKeys.find(uniform_df, "owner").segments


def test_segment_count_is_bounded_for_large_input(strained):
    large_df = strained.range(3_000_000).selectExpr("id % 3 AS owner")
    segments = HotKeys.find(large_df, "owner").segments
    assert sum(segments.values()) <= SEGMENTS_PER_TASK * task_count(strained) + len(
        segments
    )


def test_segmented_windows_match_plain_windows(rows):
    segment_spec = segment_window("owner", "time")
    frame = "ROWS BETWEEN 70 PRECEDING AND 3 FOLLOWING"
    segmented = (
        Segments.ordered(
            rows, HotKeys.find(rows, "owner"), ["time"], before=70, after=3
        )
        .with_totals({"size": "count(*)"})
        .with_totals({"last_alike": "max(time)"}, by=["amount"])
        .with_windows({"nearby": f"sum(amount) OVER ({segment_spec} {frame})"})
        .accumulate(["amount"])
        .fill_forward("rare")
    )
    plain_spec = "PARTITION BY owner ORDER BY time"
    expected_df = rows.selectExpr(
        "owner",
        "time",
        f"bigint(row_number() OVER ({plain_spec})) AS {POSITION_COLUMN}",
        "count(*) OVER (PARTITION BY owner) AS size",
        "max(time) OVER (PARTITION BY owner, amount) AS last_alike",
        f"sum(amount) OVER ({plain_spec} {frame}) AS nearby",
        f"sum(amount) OVER ({plain_spec}) AS amount",
        f"last(rare) IGNORE NULLS OVER ({plain_spec}) AS rare",
    )
    assert_same(segmented.rows().select(*expected_df.columns), expected_df)


def test_no_task_receives_most_of_a_hot_key(rows):
    summed = Segments.ordered(rows, HotKeys.find(rows, "owner"), ["time"]).accumulate(
        ["amount"]
    )
    tasks_pdf = summed.rows().withColumn("task", spark_partition_id()).toPandas()
    assert (
        tasks_pdf[tasks_pdf.owner == -1].task.value_counts(normalize=True).max() < 0.5
    )


def test_latest_n_per_key_deduplicates_heavily_repeated_timestamp(strained):
    df = strained.range(3_000, numPartitions=3).selectExpr(
        "0 AS owner", "least(id, 1000) AS time", "id AS version"
    )
    latest_df = latest_n_per_key(df, HotKeys.find(df, "owner"), "time", 2, "version")
    assert sorted(map(tuple, latest_df.collect())) == [
        (0, 999, 999, 2),
        (0, 1000, 2999, 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(strained, rows, how):
    facts_df = rows.selectExpr("nullif(owner, -2) AS owner", "time")
    lookup_df = strained.range(400).selectExpr("id % 300 - 1 AS owner", "id AS detail")
    joined_df = join_lookup(facts_df, lookup_df, "owner", ["time"], how)
    assert_same(joined_df, facts_df.join(lookup_df, "owner", how))


def test_broadcast_check_counts_bytes_not_rows(spark):
    small_df = create_session_with_settings(spark, {MAX_BROADCAST_BYTES: 10_000}).range(
        10
    )
    assert is_broadcastable(small_df)
    assert not is_broadcastable(
        small_df.selectExpr("array(repeat('x', 2000)) AS texts")
    )
