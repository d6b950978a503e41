"""Tests for persisted tables and the shared checkpoint directory."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from barlens.settings import KEY_BUCKETS, PARTITION_DAYS
from barlens.sources.layout import PartitionLayout
from barlens.sources.stored import KeyedTable, Table
from barlens.sources.workspace import (
    resolve_checkpoint_dir,
    create_small_df,
    resolve_store_dir,
)
from tests.support import create_session_with_settings, write_table

SCHEMA = "key string, version int, value string"


def content(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_unwritten_table_reads_as_empty(spark, store):
    table = Table(spark, store, SCHEMA)
    assert not table.exists() and content(table) == []
    assert table.read().columns == ["key", "version", "value"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/odd [name]*", SCHEMA)
    table.append(create_small_df(spark, [("a", 1, "kept")], SCHEMA))
    failing_df = spark.sql(
        "SELECT 'b' AS key, 1 AS version, raise_error('lost') AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    table.append(create_small_df(spark, [("c", 1, "added")], SCHEMA))
    assert content(table) == [("a", 1, "kept"), ("c", 1, "added")]


def test_replace_does_not_delete_existing_files(spark, store):
    table = Table(spark, store, SCHEMA)
    table.append(create_small_df(spark, [("a", 1, "x"), ("b", 2, "y")], SCHEMA))
    files_before = set(Path(store).rglob("*"))
    table.replace(table.read().filter("version = 2"))
    assert content(table) == [("b", 2, "y")]
    assert files_before < set(Path(store).rglob("*"))


@pytest.mark.parametrize(
    ("newest", "winner"), [([], (1, "last")), (["version"], (3, "highest"))]
)
def test_upserts_keep_one_row_per_key_through_compaction(spark, store, newest, winner):
    table = KeyedTable(
        spark, store, SCHEMA, keys=["key"], newest=newest, compact_after=3
    )
    for row in [
        ("b", 1, "untouched"),
        ("a", 3, "highest"),
        ("a", 2, None),
        ("a", 1, "last"),
    ]:
        table.upsert(create_small_df(spark, [row], SCHEMA))
    assert content(table) == [("a", *winner), ("b", 1, "untouched")]
    assert table.revisions().count() == 3


def corrupt_files(files) -> None:
    """Zero-fill files so that reading one fails the test, preserving sizes and timestamps."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def make_history_table(spark, store_dir: str, days: int, buckets: int) -> KeyedTable:
    session = create_session_with_settings(
        spark, {PARTITION_DAYS: days, KEY_BUCKETS: buckets}
    )
    schema = "day date, name bigint, value double"
    keys = ["day", "name"]
    return KeyedTable(
        session,
        store_dir,
        schema,
        layout=PartitionLayout(*keys),
        keys=keys,
        compact_after=4,
    )


def history(spark, condition: str = "true", value: str = "rand(1)"):
    columns = (
        "date_from_unix_date(int(id % 30)) AS day",
        "id DIV 30 AS name",
        f"{value} AS value",
    )
    return spark.range(30_000).selectExpr(*columns).filter(condition)


def test_late_rows_and_compaction_touch_only_affected_partitions(spark, store):
    table = make_history_table(spark, store, days=10, buckets=3)
    table.upsert(history(spark))
    late_filter = "name = 7 AND unix_date(day) IN (2, 25)"
    affected = (
        spark.read.parquet(store)
        .filter(late_filter)
        .select("_metadata.file_path")
        .collect()
    )
    files = set(Path(store).rglob("*.parquet"))
    unaffected_files = files - {
        Path(row.file_path.removeprefix("file:")) for row in affected
    }
    assert (len(files), len(unaffected_files)) == (9, 7)
    corrupt_files(unaffected_files)
    for value in range(7):
        result_df = table.upsert_and_regroup(
            history(spark, late_filter, f"{value}D"), table.keys
        )
        assert [row.value for row in result_df.collect()] == [value, value]
    assert table.hidden_folders() and not any(
        f.endswith("=1") for f in table.hidden_folders()
    )


def test_reads_across_mixed_partition_layouts(spark, store):
    make_history_table(spark, store, days=10, buckets=3).upsert(
        history(spark, "name < 20", "1D")
    )
    table = make_history_table(spark, store, days=7, buckets=2)
    table.upsert(history(spark, "name BETWEEN 10 AND 30", "2D"))
    starts_df = history(spark, "name IN (5, 15, 25) AND unix_date(day) = name")
    df = table.revisions_since(
        starts_df.selectExpr("name", "to_timestamp_ntz(day) AS start")
    )
    assert dict(df.groupBy("name").count().collect()) == {5: 25, 15: 2 * 15, 25: 5}


def test_new_stores_use_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": tmp_path,
    }
    resolve_checkpoint_dir(spark)
    assert (
        Path(resolve_store_dir(create_session_with_settings(spark, settings))).parent
        == tmp_path
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
