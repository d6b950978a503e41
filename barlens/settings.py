"""Trading parameters, and session settings for tuning parallelism and partitioning."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

MIN_SEGMENT_ROWS = "spark.barlens.minSegmentRows"
TASK_ROWS = "spark.barlens.taskRows"
MAX_BROADCAST_BYTES = "spark.barlens.maxBroadcastBytes"
MAX_BATCH_BYTES = "spark.barlens.maxBatchBytes"
PARTITION_DAYS = "spark.barlens.partitionDays"
KEY_BUCKETS = "spark.barlens.keyBuckets"

# At or above this task count, tables are assumed large enough for fine-grained partitioning.
_INITIAL_SHUFFLE_PARTITIONS = 256

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


@dataclass(frozen=True)
class TradingRules:
    """Limits and thresholds shared by signals, risk checks and health scores.

    Account-level ``max_position_size`` and ``max_trades_per_day`` take precedence.
    ``stop_loss`` and ``take_profit`` are fractions of the price per unit of signal.
    """

    max_position_size: int = 1
    max_trades_per_day: int = 5
    cool_down_seconds: int = 300
    circuit_breaker_health: float = 0.65
    critical_health: float = 0.5
    confidence_threshold: float = 0.75
    stop_loss: float = 0.5
    take_profit: float = 1.0
    max_drawdown: float = 2.0
    min_f1: float = 0.75
    max_feature_shift: float = 0.1
    retrain_after_days: int = 3

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if type(value) not in (int, float) or not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number")
        for name in ("cool_down_seconds", "take_profit", "max_drawdown", "min_f1"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @classmethod
    def from_json(cls, path: str) -> TradingRules:
        """Load rules from a JSON file, using defaults for omitted fields."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_RULES = TradingRules()


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle parallelism as a number of tasks."""
    partition_counts = (int(spark.conf.get(name) or 0) for name in _PARTITION_SETTINGS)
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


def min_segment_rows(spark: SparkSession, overhead_rows: int = 0) -> int:
    """Return the minimum number of rows for one key that justifies a separate task.

    The default is sized so that ``overhead_rows`` adds at most 25% to a segment's work.
    """
    return int(spark.conf.get(MIN_SEGMENT_ROWS, None) or max(50_000, 4 * overhead_rows))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task when sorting or grouping a large table."""
    return int(spark.conf.get(TASK_ROWS, None) or 250_000)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, None) or 64 * 2**20)


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate limit on bytes of new files read per load or micro-batch."""
    return int(spark.conf.get(MAX_BATCH_BYTES, None) or task_count(spark) * 2**30)


def partition_days(spark: SparkSession) -> int:
    """Return the number of days per partition of a stored table."""
    default_days = 1 if task_count(spark) >= _INITIAL_SHUFFLE_PARTITIONS else 32
    return int(spark.conf.get(PARTITION_DAYS, None) or default_days)


def key_buckets(spark: SparkSession) -> int:
    """Return the number of key buckets per time partition of a stored table."""
    return int(
        spark.conf.get(KEY_BUCKETS, None)
        or max(1, task_count(spark) // _INITIAL_SHUFFLE_PARTITIONS)
    )
