"""Read raw files from a landing folder as rows of the input tables.

Clients of the price and news services only need to save each response as a separate file::

    price_fetches   <folder>/symbol=<symbol>/<any name>    a JSON price response
    price_files     <folder>/symbol=<symbol>/<any name>    a CSV file with a header
    news_fetches    <folder>/run=<20250131T091500>/keyword=<keyword>/source=<source>/<any name>

Folder names are percent-encoded where needed, like Spark partition directories. Each row's id is a
hash of the file path and modification time, so re-reading a file produces a duplicate row, which
every job deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlens.functions.times import parse_iso_time

_SAVED_RESPONSE_STATUS = 200
_NEWS_SCHEMA = (
    "articles array<struct<title: string, description: string, publishedAt: string>>"
)
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_modification_time)"
_FILE_TIME = """TIMESTAMP_NTZ '1970-01-01'
    + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"""


def price_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved price responses, using the file modification time as ``fetched_at``."""
    return _read_whole_files(spark, folder, "symbol").selectExpr(
        "id AS fetch_id",
        "symbol",
        "saved_at AS fetched_at",
        f"{_SAVED_RESPONSE_STATUS} AS http_status",
        "string(NULL) AS failure",
        "value AS body",
    )


def price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved CSV price files, one row per file."""
    files_df = _read_whole_files(spark, folder, "symbol")
    return files_df.selectExpr(
        "id AS file_id", "symbol", "saved_at", "value AS content"
    )


def news_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved news search responses. Malformed responses have null ``articles``."""
    article_expr = "named_struct('title', a.title, 'description', a.description, "
    article_expr += "'published_at', a.publishedAt)"
    articles_expr = f"from_json(value, '{_NEWS_SCHEMA}').articles"
    return (
        _read_whole_files(spark, folder, "run", "keyword", "source")
        .withColumn("run_at", parse_iso_time(col("run")))
        .selectExpr(
            "id AS fetch_id",
            "coalesce(run_at, raise_error('not an ISO 8601 time: run=' || run)) AS run_at",
            "keyword",
            "source",
            f"{_SAVED_RESPONSE_STATUS} AS http_status",
            f"transform({articles_expr}, a -> {article_expr}) AS articles",
        )
    )


READERS = {
    reader.__name__: reader for reader in (price_fetches, price_files, news_fetches)
}


def _read_whole_files(
    spark: SparkSession, folder: str, *partition_cols: str
) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in ("value", *partition_cols))
    files_df = spark.read.schema(schema).text(str(folder), wholetext=True)
    return files_df.selectExpr("*", f"{_FILE_ID} AS id", f"{_FILE_TIME} AS saved_at")
