"""Test helpers for building small corpora and the edge cases every corpus operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Rows = Sequence[tuple[int | None, str | None]]

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "keep_id",
        "row",
        "place",
        "verdict",
        "kept",
        "spans",
        "removed",
        "text_hash",
    ),
    *(
        "line",
        "position",
        "index",
        "signature",
        "component_id",
        "ids",
        "score",
        "a.b",
        "c`d",
    ),
)

_EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\x0b\x0c",
        "one",
        "two words",
        "12 34 !?",
        "a\x00b\x1cc\x85d",
    ),
    *("Ünï çode İ ß 漢字 😀 é", "\ufeffmarked ▁ <s> <|endoftext|>", "  padded  \r\n"),
)


def prose(seed: int, num_words: int) -> str:
    """Generate random text with a stop word as every fourth word. Overlap across seeds is rare."""
    rng = random.Random(seed)
    letters = (
        rng.choices("aeioubdgklmnprst", k=rng.randint(4, 8)) for _ in range(num_words)
    )
    words = map("".join, letters)
    return " ".join("the" if i % 4 == 3 else word for i, word in enumerate(words))


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and unusual IDs."""
    long_text = "\n".join(
        prose(-line, 20) for line in range(1000, 1000 + long_words // 20)
    )
    duplicate = (9100, prose(9100, 60))
    rows = [
        *enumerate(_EDGE_CASE_TEXTS, start=9000),
        duplicate,
        duplicate,
        (9101, long_text),
    ]
    return [*rows, (9102, "x" * 20_000), (-7, prose(9103, 60)), (None, prose(9104, 60))]


def make_corpus_df(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and every column in ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(partitions).select("*", *extra_cols)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, converting nested lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def expected_corpus_multiset(rows: Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, including the extra columns ``make_corpus_df`` adds."""
    return to_multiset((*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
