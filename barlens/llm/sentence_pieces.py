"""Encode and decode a corpus with SentencePiece, matching the library's output.

Rows are processed independently without a shuffle, so duplicate rows get the same result and
``doc_id`` may be null. Null or empty text produces no ids. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, transform, when
from sentencepiece import SentencePieceProcessor

from barlens.llm.corpus import select_texts
from barlens.llm.kernels.batches import slice_batches
from barlens.llm.kernels.pieces import PieceCodec
from barlens.llm.tokens import Batches, broadcast_cached_loader


def encode(docs: DataFrame, model_path: str | Path, decoded: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS or EOS.

    If ``decoded`` is true, also decode the ids into a ``decoded`` column in the same pass.
    """
    get_codec = broadcast_cached_loader(docs.sparkSession, PieceCodec, model_path)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_codec().encode(batch["text"]),
            }
            if decoded:
                columns["decoded"] = get_codec().decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null or out-of-vocabulary ids map to the unknown token.
    """
    get_codec = broadcast_cached_loader(df.sparkSession, PieceCodec, model_path)
    model = SentencePieceProcessor(model_file=str(model_path))
    max_id, unk_id = len(model) - 1, model.unk_id()
    ids = transform(
        df["ids"], lambda x: when(x.between(0, max_id), x).otherwise(unk_id)
    )

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    cleaned_df = df.select(df["doc_id"].cast("long"), coalesce(ids, array()))
    return cleaned_df.toDF("doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )
