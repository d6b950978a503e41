"""Helpers for intermediate results, which are kept on shared storage to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_store_dir(spark: SparkSession, store: str | None = None) -> str:
    """Return the folder for a job's tables, by default a new one under the checkpoint directory."""
    return store or f"{resolve_checkpoint_dir(spark)}/barlens-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that every later action sees the same rows."""
    resolve_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for consecutive writes. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it has too few partitions to use all cores.

    Text compresses so well that a single file split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid a Python worker."""
    fields = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(fields.names)
    }
    return spark.createDataFrame(pa.table(columns), fields).coalesce(1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


def build_glob(folder: str, pattern: str) -> str:
    """Build a glob for ``pattern`` under ``folder``, escaping the folder path."""
    return f"{escape_glob(folder)}/{pattern}"


def get_folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a folder on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )


def list_matching_paths(spark: SparkSession, glob: str) -> list[str]:
    """List the paths that match a glob on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(glob)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]
