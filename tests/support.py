"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlens.plans import sql
from barlens.sources.stored import Table
from barlens.sources.tables import SCHEMAS


class SqlDefinitions:
    """Runs the reference SQL definitions in DuckDB over a data directory, caching each result."""

    def __init__(self, data_dir: str | Path) -> None:
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'; SET threads = 1")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self.db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")

    def result(self, name: str) -> pa.Table:
        for step in (*sql.resolve_dependencies(name), name):
            self.db.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {sql.read_definition(step)}"
            )
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql_text: str) -> pa.Table:
        return pa.table(self.db.sql(sql_text))


@dataclass
class InjectedWriteError:
    """State of an injected fault that triggers once ``writes_left`` more writes have been allowed."""

    writes_left: int
    happened: bool = False


class WriteFaultInjector:
    """Fails a job just before its nth write to the tables under a given directory."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch) -> None:
        self._planned: dict[str, InjectedWriteError] = {}
        original_write = Table._write

        def write_or_fail(table: Table, *args: object) -> DataFrame:
            for directory, fault in list(self._planned.items()):
                if table.path.startswith(directory):
                    fault.writes_left -= 1
                    if fault.writes_left < 0:
                        fault.happened = True
                        raise InterruptedError(f"stopped before writing {table.path}")
            return original_write(table, *args)

        monkeypatch.setattr(Table, "_write", write_or_fail)

    @contextmanager
    def before_write(
        self, write_number: int, directory: str
    ) -> Iterator[InjectedWriteError]:
        fault = self._planned[directory] = InjectedWriteError(
            writes_left=write_number - 1
        )
        try:
            yield fault
        except (InterruptedError, StreamingQueryException):
            if not fault.happened:
                raise
        finally:
            del self._planned[directory]


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a new session on the same SparkContext with the given settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` to a thread pool for each distinct ``name`` in the module's selected tests.

    Query planning dominates Spark's runtime on small inputs, so concurrent jobs save minutes.
    """
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(work, name) for name in names}
        pool.shutdown(cancel_futures=True)


def area_under_curve(scores: pd.Series, targets: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative row."""
    n_pos, n_neg = targets.sum(), (1 - targets).sum()
    return (scores.rank()[targets == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    dtypes = _column_types(actual)
    assert list(dtypes.items()) == list(_column_types(expected).items()), (
        dtypes,
        _column_types(expected),
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_columns = sorted(
        (n for n in dtypes if dtypes[n] != "list"), key=lambda n: dtypes[n] == "double"
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in dtypes:
        mismatches = np.flatnonzero(~_match_mask(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in {actual.take(mismatches[:1]).to_pylist()}, "
            f"expected {expected.take(mismatches[:1]).to_pylist()}"
        )


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        f.name: str(f.type).removeprefix("large_").split("<")[0] for f in table.schema
    }


def _match_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if actual.type != pa.float64():
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())], bool
        )
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-10, atol=1e-6, equal_nan=True
    )
    return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
