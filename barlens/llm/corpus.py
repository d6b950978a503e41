"""Input table readers and helpers shared by all corpus operators."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from barlens.sources.workspace import build_glob

# Word delimiters: the characters that \s matches in Spark's regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(build_glob(data_dir, "documents.parquet"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(build_glob(data_dir, "pages.parquet"))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def merge_result_columns(
    docs: DataFrame, results: Mapping[str, Column]
) -> list[Column]:
    """Return the columns of ``docs`` followed by ``results``, replacing same-named ones in place.

    The columns are bound to ``docs``, so they can be selected unambiguously after a join.
    """
    remaining = dict(results)
    columns = [
        remaining.pop(name.lower(), docs["`" + name.replace("`", "``") + "`"]).alias(
            name
        )
        for name in docs.columns
    ]
    return columns + [column.alias(name) for name, column in remaining.items()]


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after a text rewrite, if it exists as an int or bigint column."""
    dtype = dict(docs.dtypes).get("n_chars")
    if dtype not in ("int", "bigint"):
        return docs
    return docs.withColumn("n_chars", length(text_or_empty(docs)).cast(dtype))
