"""On-disk storage for a tokenised corpus, with random access to individual tokens.

Documents are range-partitioned and sorted, and each task writes its own shards in the format
defined by ``kernels.shards``. Every task attempt uses new file names, and only files listed in the
manifest are read. Spark commits the manifest last, so executor loss leaves at most orphan files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from barlens.llm.corpus import select_texts
from barlens.llm.kernels.shards import Shard, group_by_token_count, write_shard
from barlens.llm.numbering import partition_offset
from barlens.llm.tokens import Batches, batch_tokenizer
from barlens.settings import task_count
from barlens.sources.workspace import build_glob, list_matching_paths, pin

SHARD_TOKENS = 2**24

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, start long, n_tokens long"
)


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards and their ``manifest``, accessible to all executors."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str | Path,
        eos_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenise each full text, append ``eos_id`` and write the ids by ascending ``doc_id``.

        Null or empty text produces only the EOS id. Rows with a null ``doc_id`` sort first. Rows
        with a duplicate ``doc_id`` are all written, ordered by text. Documents are never split
        across shards, and empty input creates an empty store. An existing store is not overwritten.
        """
        spark = docs.sparkSession
        if list_matching_paths(spark, build_glob(path, "manifest")):
            raise FileExistsError(f"{path} already holds tokens")
        tokenize_batches = batch_tokenizer(spark, tokenizer_path, eos_id)

        def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            local_offset = 0
            for shard in group_by_token_count(tokenize_batches(batches), shard_tokens):
                n_tokens = pc.sum(pc.list_value_length(shard["ids"])).as_py()
                doc_ids = shard["doc_id"].combine_chunks()
                yield pa.record_batch(
                    {
                        "file": [write_shard(f"{path}/shards", shard)],
                        "first_doc_id": doc_ids[:1],
                        "last_doc_id": doc_ids[-1:],
                        "start": [local_offset],
                        "n_tokens": [n_tokens],
                    }
                )
                local_offset += n_tokens

        sorted_docs = (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        files = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        shards = pin(files.withColumn("part", spark_partition_id()))
        global_offset = col("start") + partition_offset(
            shards, col("part"), col("n_tokens")
        )
        manifest = shards.withColumn("start", global_offset).drop("part")
        manifest.hint("rebalance").write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def manifest(self) -> DataFrame:
        """Return one row per shard with its ``doc_id`` range, ``start`` offset and token count."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            build_glob(self.path, "manifest")
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset ``start``, ``ids`` and ``ids_crc32``.

        The checksum is computed over the ids as little-endian unsigned 32-bit integers.
        """
        shard_dir = f"{self.path}/shards"

        def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield from Shard(f"{shard_dir}/{entry['file']}").documents(
                    entry["start"]
                )

        files = self.manifest().repartitionByRange(task_count(self.spark), "start")
        return files.mapInArrow(
            read_shards, "doc_id long, start long, ids array<int>, ids_crc32 long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return each corpus ``position`` with its ``token``, which is null if there is none."""
        shard_dir = f"{self.path}/shards"

        def lookup_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
            open_shard = lru_cache(maxsize=1)(lambda file: Shard(f"{shard_dir}/{file}"))
            for batch in batches:
                runs = pc.run_end_encode(batch["file"])
                run_start = 0
                for file, run_end in zip(
                    runs.values.to_pylist(), runs.run_ends.to_pylist()
                ):
                    rows = batch[run_start:run_end]
                    run_start = run_end
                    token_ids = (
                        open_shard(file).take(rows["place"])
                        if file
                        else [None] * len(rows)
                    )
                    tokens = pa.array(token_ids, pa.int32())
                    yield pa.record_batch(
                        {"position": rows["position"], "token": tokens}
                    )

        # Bin shards and positions by corpus offset to turn the range join into an equi-join.
        bins_expr = f"sequence(start DIV {SHARD_TOKENS}, (start + n_tokens - 1) DIV {SHARD_TOKENS})"
        files = self.manifest().selectExpr("*", f"explode({bins_expr}) AS stretch")
        offset_in_shard = col("position") - col("start")
        same_bin = expr(f"position DIV {SHARD_TOKENS} = stretch")
        join_condition = same_bin & offset_in_shard.between(0, col("n_tokens") - 1)
        return (
            positions.select(positions["position"].cast("long").alias("position"))
            .join(files, join_condition, "left")
            .select("position", "file", offset_in_shard.alias("place"))
            .sortWithinPartitions("file")
            .mapInArrow(lookup_tokens, "position long, token int")
        )
