"""Intermediate table storage for multi-pass operators."""

from __future__ import annotations

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barlens.sources.workspace import build_glob, resolve_store_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A new folder inside ``spark.checkpoint.dir`` that is removed when the block ends.

    A written table outlives executors and cuts lineage, as a checkpoint does. It also resets
    Spark's size estimates, which otherwise multiply with every join of a loop, and it lets adaptive
    execution split the hot keys of a join, which it cannot do against an aggregate in the same
    plan. Within the block, shuffle files are released as soon as the table that they feed is
    written.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = resolve_store_dir(spark)
        self._numbers = count()

    def __enter__(self) -> Self:
        self._released_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._released_before)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid until the context exits."""
        name = f"table-{next(self._numbers)}"
        df.write.parquet(f"{self._folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(
            build_glob(self._folder, name)
        )
