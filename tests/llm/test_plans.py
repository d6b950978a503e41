"""Test the corpus plans on the sample tables."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlens.llm import plans, sql
from barlens.llm.corpus import resolve_tokenizer_path
from barlens.sources.workspace import create_small_df
from tests.llm.support import to_multiset
from tests.llm.test_secret_scan import find_pattern_spans
from tests.support import assert_same


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")


@pytest.fixture(scope="module")
def token_ids(documents):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(plans.WORD_TOKENIZER)))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in documents.text
    ]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.exact_dedup, sql.EXACT_DUPLICATE_GROUPS),
        (plans.near_dedup, sql.NEAR_DUPLICATE_GROUPS),
        (plans.quality_rules, sql.QUALITY_VERDICTS),
    ],
    ids=["exact_dedup", "near_dedup", "quality_rules"],
)
def test_plans_match_reference_sql(spark, data_dir, plan, statement):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'")
    assert_same(plan(spark, data_dir), pa.table(db.sql(statement)))


def test_quality_rules_match_labels(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    report = (
        plans.quality_rules(spark, data_dir)
        .toPandas()
        .merge(labels)
        .query("n_words >= 50")
    )
    assert (report.kept == (report.quality == 1)).mean() > 0.99


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, documents):
    predictions = plans.language_id(spark, data_dir).toPandas().merge(documents)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert predictions.query("held_out").eval("lang_pred == lang").mean() > 0.97


def test_html_extraction_returns_full_articles(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (html.unescape(re.sub("<br?>", " ", block)).split() for block in blocks)
        return "\n".join(" ".join(words) for words in lines if words)

    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    texts = pages.html.map(extract_article)
    expected = zip(pages.page_id, pages.url, texts, texts.map(len))
    assert to_multiset(plans.html_extraction(spark, data_dir)) == to_multiset(expected)


def test_token_store_matches_reference_tokenizer(spark, data_dir, documents, token_ids):
    sizes = np.array(list(map(len, token_ids)))
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = zip(documents.doc_id, sizes.cumsum() - sizes, sizes, checksums)
    assert to_multiset(plans.token_store(spark, data_dir)) == to_multiset(expected)


def test_batches_cover_all_tokens_with_low_padding_overhead(spark, data_dir, token_ids):
    plan = plans.length_buckets(spark, data_dir).toPandas()
    assert list(plan.groupby("doc_id").n_tokens.sum()) == list(map(len, token_ids))
    assert plan.n_tokens.sum() > 0.88 * plan.padded_length.sum()


def test_batch_checksums_match_padded_token_ids(spark, data_dir, documents, token_ids):
    ids_by_doc = dict(zip(documents.doc_id, token_ids))
    rows = []
    for slot in plans.length_buckets(spark, data_dir).collect():
        ids = ids_by_doc[slot.doc_id][slot.first_token :][: slot.n_tokens]
        rows.append(
            (slot.ids_xxhash64, ids + [plans.PAD_ID] * (slot.padded_length - len(ids)))
        )
    padded = create_small_df(spark, rows, "checksum long, ids array<int>")
    assert rows and padded.where("checksum != xxhash64(ids)").isEmpty()


def test_round_trip_digests_match_sentencepiece(spark, data_dir, documents):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(plans.PIECE_MODEL))
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(documents.doc_id, tokenizer.encode(list(documents.text)))
    ]
    assert to_multiset(plans.piece_round_trip(spark, data_dir)) == to_multiset(expected)


def test_secret_counts_and_digests(spark, data_dir, documents):
    actual = plans.secret_scan(spark, data_dir).toPandas().merge(documents)
    assert len(actual) == len(documents) and actual.n_assign.any()
    for row in actual.itertuples():
        spans = [":".join(map(str, span)) for span in find_pattern_spans(row.text)]
        kinds = ("assign", "access", "hex")
        counts = [sum(span.startswith(kind) for span in spans) for kind in kinds]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == sha256_hex(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))


def test_line_dedup_keeps_all_distinct_lines_and_removes_long_duplicates(
    spark, data_dir, documents
):
    def explode_lines(pdf):
        return (
            pdf.text.str.split("\n").explode().str.strip().loc[lambda line: line != ""]
        )

    kept_lines = explode_lines(plans.line_dedup(spark, data_dir).toPandas())
    assert (
        set(kept_lines) == set(explode_lines(documents))
        and kept_lines[kept_lines.str.len() >= 40].is_unique
    )
