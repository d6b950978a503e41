"""Run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, transform, xxhash64

from barlens.llm import sentence_pieces
from barlens.llm.corpus import read_documents, read_pages, resolve_tokenizer_path
from barlens.llm.exact_dedup import find_exact_duplicates
from barlens.llm.expressions import count_where
from barlens.llm.html_examples import generate_example_pages
from barlens.llm.html_text import MainTextExtractor
from barlens.llm.kernels.minhash import MinHash
from barlens.llm.language import LanguageModel
from barlens.llm.line_dedup import remove_repeated_lines
from barlens.llm.near_dedup import find_near_duplicates
from barlens.llm.packing import pack
from barlens.llm.quality import quality_report
from barlens.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from barlens.llm.token_store import TokenStore
from barlens.llm.tokens import tokenize
from barlens.sources.workspace import resolve_store_dir

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
# The sequence length distinguishes padding from the sequence's own end token.
PAD_ID = END_ID
PIECE_MODEL = "piece_bpe_32k.model"


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree fitted on the built-in labelled pages."""
    return MainTextExtractor.fit(generate_example_pages(spark)).extract(
        read_pages(spark, data_dir)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; a third is ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    tokens = TokenStore.write(
        read_documents(spark, data_dir),
        f"{resolve_store_dir(spark, store)}/tokens",
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    columns = ("doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32")
    return tokens.documents().selectExpr(*columns)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", entries)

    def count_spans(kind: str) -> Column:
        return count_where(col("spans"), lambda span: span["kind"] == kind).cast("long")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode(
        read_documents(spark, data_dir), model_path, decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is kept, and the rules it violates."""
    return quality_report(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", concat_ws(",", "broken_rules").alias("broken_rules")),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with repeated runs of lines removed, plus their positions."""
    deduplicated = remove_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def length_buckets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each sequence's bucket, batch and slot, with a checksum of its padded token ids."""
    slots = pack_documents(read_documents(spark, data_dir), tokenizer_dir)
    return slots.withColumn("ids_xxhash64", xxhash64("input_ids")).drop("input_ids")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and flag the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into padded batches, one row per slot, tokenized as in ``token_store``."""
    tokens = tokenize(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return pack(tokens, PAD_ID)
