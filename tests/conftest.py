"""Shared fixtures for Spark sessions and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barlens.session import build_session
from barlens.settings import MAX_BROADCAST_BYTES, MIN_SEGMENT_ROWS
from tests import odd_tables
from tests.support import create_session_with_settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths and uses a half-hour-offset time zone."""
    settings = {
        MIN_SEGMENT_ROWS: 16,
        MAX_BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return create_session_with_settings(spark, settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.generate_all_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def store(tmp_path: Path) -> str:
    return str(tmp_path / "store")
