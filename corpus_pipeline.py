"""A five-stage pipeline that turns raw documents into padded training batches.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document columns, including any extra ones. Empty input produces empty
output. Identical rows are kept or dropped together, and rows with a null ``doc_id`` pass through
both deduplication stages unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barlens.llm.corpus import read_documents
from barlens.llm.line_dedup import drop_repeated_lines
from barlens.llm.near_dedup import drop_near_duplicates
from barlens.llm.plans import pack_documents
from barlens.llm.quality import drop_low_quality
from barlens.llm.secret_scan import redact_secrets
from barlens.sources.workspace import build_glob, list_matching_paths, resolve_store_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate line sequences, and drop documents left empty."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence a bucket, batch, slot and padded ids. Empty text is one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final stage's output.

    Each stage's output is written as Parquet to a new folder in ``<store>/<stage>`` and read back
    for the next stage, so the cleaned corpus is in ``<store>/secret_scan``. Rerunning with the same
    store resumes after the last completed stage; use a new store for new documents.
    """
    store = resolve_store_dir(spark, store)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        success_glob = build_glob(store, f"{name}/*/_SUCCESS")
        if not list_matching_paths(spark, success_glob):
            stage(spark, docs, sf_dir).write.parquet(
                f"{store}/{name}/{uuid.uuid4().hex}"
            )
        output_dir = list_matching_paths(spark, success_glob)[0].removesuffix(
            "/_SUCCESS"
        )
        docs = spark.read.parquet(build_glob(output_dir, ""))
    return docs
