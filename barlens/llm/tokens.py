"""Tokenise documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlens.llm.corpus import select_texts
from barlens.llm.kernels.batches import unpack_id_lists, slice_batches
from barlens.llm.kernels.words import TextEncoder

type Batches = Iterable[pa.RecordBatch]


def broadcast_cached_loader[T](
    spark: SparkSession, factory: Callable[[bytes], T], path: str | Path
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a loader that lazily applies ``factory`` to it.

    Executors do not need a local copy of the file. The result is cached on the broadcast value in
    each Python worker, so its own caches are reused across tasks and released with the job.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["file"])
        return cache["built"]

    return get_or_create


def batch_tokenizer(
    spark: SparkSession, tokenizer_path: str | Path, eos_id: int
) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that replaces each document's ``text`` with its ``ids``."""
    get_encoder = broadcast_cached_loader(spark, TextEncoder, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = unpack_id_lists(get_encoder().encode(batch["text"], eos_id))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return tokenize_batches


def tokenize(docs: DataFrame, tokenizer_path: str | Path, eos_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, ending in ``eos_id``.

    Null or empty text produces only the EOS id.
    """
    tokenize_batches = batch_tokenizer(docs.sparkSession, tokenizer_path, eos_id)
    return select_texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, ids array<int>"
    )
