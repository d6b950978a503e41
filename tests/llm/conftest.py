"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.support import create_session_with_settings


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session that spreads small inputs across partitions and disables auto-broadcast."""
    settings = {
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    return create_session_with_settings(spark, settings)
