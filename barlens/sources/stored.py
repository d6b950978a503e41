"""Output tables, stored as append-only folders of plain Parquet, JSON or CSV.

Each write goes to a new folder, ``replaces_from=<f>/revision=<r>``, and is committed once Spark
creates its ``_SUCCESS`` marker. A job that fails mid-write therefore leaves the table unchanged,
and write cost depends on batch size rather than table size. A write supersedes earlier writes from
revision ``f`` onward: none for an append, all for an overwrite, and the latest few for a
compaction. Nothing is deleted; ``hidden_folders`` lists the folders that can be cleaned up. Each
table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barlens.functions.formulas import derive
from barlens.functions.times import timestamp_literal
from barlens.operators.latest import latest_per_key
from barlens.operators.skew import join_lookup
from barlens.sources.layout import PARTITION_COLUMNS, PartitionLayout
from barlens.sources.workspace import get_folder_bytes, build_glob, list_matching_paths

REVISION = "revision"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    },
    "csv": {"header": "true"},
}


class _Write(NamedTuple):
    revision: int
    replaces_from: int

    @property
    def folder(self) -> str:
        return f"replaces_from={self.replaces_from}/{REVISION}={self.revision}"


@dataclass(frozen=True)
class Table:
    """A stored table with a declared schema that supports appends and full overwrites.

    With a ``layout``, reads can be pruned to the partitions affected by a batch.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    layout: PartitionLayout | None = None
    _partitions: Column | None = field(default=None, compare=False)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._live())

    def append(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append rows and return them as read back from storage.

        If ``rebalance`` is false, rows are not shuffled by partition columns and every task writes
        its own files.
        """
        return self._write(df, None, rebalance)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, 0)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.revisions().drop(REVISION)

    def revisions(self) -> DataFrame:
        """Read every row written since the last ``replace``, with its revision number."""
        return self._load(self._live())

    def around(self, batch_df: DataFrame) -> Self:
        """Return a view that reads only the partitions covering the batch's days and keys."""
        return replace(self, _partitions=self.layout.around(batch_df))

    def of_keys(self, keys_df: DataFrame) -> Self:
        """Return a view that reads only the partitions covering the given keys."""
        return replace(self, _partitions=self.layout.of_keys(keys_df))

    def revisions_since(self, start_times_df: DataFrame) -> DataFrame:
        """Read ``revisions`` for each key in ``start_times_df``, from its ``start`` time onward."""
        key_col = self.layout.key
        time_col = self.layout.time
        min_start = start_times_df.agg(F.min("start")).first()[0] or datetime.max
        pruned_df = replace(
            self, _partitions=self.layout.since(start_times_df)
        ).revisions()
        recent_df = pruned_df.filter(col(time_col) >= timestamp_literal(min_start))
        return join_lookup(
            recent_df, start_times_df, key_col, [time_col], how="inner"
        ).filter(f"{time_col} >= start")

    def hidden_folders(self) -> list[str]:
        """List folders of superseded or aborted writes, safe to delete once no reader uses them."""
        active_writes = self._live()
        older_writes = (
            write
            for write in self._list()
            if active_writes and write < active_writes[-1]
        )
        return [
            f"{self.path}/{write.folder}"
            for write in older_writes
            if write not in active_writes
        ]

    @cached_property
    def _types(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema)
        return {field.name: field.dataType.simpleString() for field in fields}

    def _live(self) -> list[_Write]:
        active_writes: list[_Write] = []
        for write in self._list("/_SUCCESS"):
            while active_writes and active_writes[-1].revision >= write.replaces_from:
                active_writes.pop()
            active_writes.append(write)
        return active_writes

    def _list(self, marker: str = "") -> list[_Write]:
        glob = build_glob(self.path, f"replaces_from=*/revision=*{marker}")
        pattern = re.compile(rf"replaces_from=(\d+)/revision=(\d+){marker}$")
        matches = map(pattern.search, list_matching_paths(self.spark, glob))
        return sorted(
            _Write(int(match[2]), int(match[1])) for match in matches if match
        )

    def _write(
        self, df: DataFrame, replaces_from: int | None, rebalance: bool = True
    ) -> DataFrame:
        revision = 1 + max((write.revision for write in self._list()), default=0)
        write = _Write(revision, revision if replaces_from is None else replaces_from)
        df = df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )
        partition_exprs = self.layout.formulas(self.spark) if self.layout else {}
        partition_cols = [*self.partition_by, *partition_exprs]
        df = derive(df, partition_exprs)
        if partition_cols and rebalance:
            # Write few files per partition while still splitting large partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        writer = df.write.format(self.file_format).options(**self._write_options())
        writer.partitionBy(*partition_cols).save(f"{self.path}/{write.folder}")
        return self._load([write]).drop(REVISION)

    def _write_options(self) -> dict[str, str]:
        # Computed doubles rarely repeat, and attempting dictionary encoding triples the write time.
        double_cols = (name for name, dtype in self._types.items() if dtype == "double")
        return {
            **_FORMAT_OPTIONS[self.file_format],
            **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols},
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }

    def _load(self, writes: Sequence[_Write]) -> DataFrame:
        column_types = self._types | {REVISION: "bigint"}
        if not writes:
            null_exprs = (
                f"cast(NULL AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        partition_fields = [f"{name} int" for name in PARTITION_COLUMNS if self.layout]
        df = (
            self.spark.read.format(self.file_format)
            .schema(", ".join([self.schema, f"{REVISION} bigint", *partition_fields]))
            .options(basePath=self.path, **_FORMAT_OPTIONS[self.file_format])
            .load([build_glob(self.path, write.folder) for write in writes])
        )
        if self._partitions is not None:
            df = df.filter(self._partitions)
        return df.selectExpr(*column_types)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    Keys must not be null. For each key, the row with the greatest ``newest`` columns is kept, with
    ties going to the latest write, so upserts are idempotent. Once there are ``compact_after``
    active writes, the most recent are compacted. Compaction starts at the first write that is no
    larger than all later writes combined, so most of a table is not rewritten until it has doubled.
    """

    keys: Sequence[str]
    newest: Sequence[str] = ()
    compact_after: int = 64

    def upsert(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Upsert rows, which must have unique keys, and return them as read back from storage."""
        written_df = self.append(df, rebalance)
        if len(active_writes := self._live()) >= self.compact_after:
            self._compact(active_writes)
        return written_df

    def upsert_and_regroup(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Upsert rows and return all current rows of the affected groups.

        ``group_cols`` must be a subset of the keys that includes the layout's time and key columns.
        """
        was_empty = not self.exists()
        written_df = self.upsert(df)
        if was_empty:
            return written_df
        time_filter = time_range_filter(written_df, self.layout.time)
        groups_df = written_df.select(*group_cols).distinct()
        pruned_table = self.around(written_df)
        return pruned_table.read(
            lambda df: df.filter(time_filter).join(
                groups_df, list(group_cols), "left_semi"
            )
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current row for each key. ``prefilter`` restricts the keys before the merge."""
        active_writes = self._live()
        df = self._load(active_writes)
        if prefilter:
            df = prefilter(df)
        if len(active_writes) <= 1:
            return df.drop(REVISION)
        if prefilter or self.newest:
            return self._merged(df)
        # The first write usually holds most of the table, so anti-join it to avoid shuffling it.
        is_base = col(REVISION) == active_writes[0].revision
        base_df = df.filter(is_base).drop(REVISION)
        updates_df = df.filter(~is_base)
        return self._merged(updates_df).unionByName(
            base_df.join(updates_df, list(self.keys), "left_anti")
        )

    def _compact(self, active_writes: Sequence[_Write]) -> None:
        sizes = [
            get_folder_bytes(self.spark, f"{self.path}/{write.folder}")
            for write in active_writes
        ]
        for index, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[index + 1 :]):
                self._write(
                    self._merged(self._load(active_writes[index:])),
                    active_writes[index].revision,
                )
                return

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.newest, REVISION]).drop(REVISION)


def time_range_filter(batch_df: DataFrame, time_col: str) -> Column:
    """Build a filter on the batch's time range, with literal bounds for Parquet data skipping."""
    [bounds] = batch_df.selectExpr(
        f"string(min({time_col}))", f"string(max({time_col}))"
    ).collect()
    return col(time_col).between(
        *(lit(bound).cast(batch_df.schema[time_col].dataType) for bound in bounds)
    )
