"""Test the corpus pipeline end to end, from documents to batches. The test password is fake."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import to_multiset, make_corpus_df, make_edge_case_rows, prose

PASSAGE = prose(50, 60)
ROWS = [
    (1, f"{prose(1, 200)}\n{PASSAGE}"),
    (2, "buy now " * 40),
    (3, f"{prose(1, 200)}\n{PASSAGE}"),
    (4, f"{PASSAGE}\n{prose(4, 200)}"),
    (5, prose(5, 200)),
    (6, prose(5, 195)),
    (7, f"{prose(7, 80)} password=made-up-1 end"),
]


def test_pipeline_applies_each_stage_and_is_idempotent(spark, tmp_path):
    docs = make_corpus_df(spark, ROWS + make_edge_case_rows()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    plan = corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "store"))

    def read_stage_output(stage):
        [output_dir] = (tmp_path / "store" / stage).iterdir()
        pdf = pd.read_parquet(output_dir)
        assert list(pdf.columns) == docs.columns and pdf.n_chars.equals(
            pdf.text.str.len()
        )
        return dict(pdf.query("0 < doc_id < 10")[["doc_id", "text"]].values)

    assert set(read_stage_output("quality_rules")) == {1, 3, 4, 5, 6, 7}
    assert set(read_stage_output("line_dedup")) == {1, 4, 5, 6, 7}
    assert set(read_stage_output("near_dedup")) == {1, 4, 5, 7}
    cleaned = {
        1: ROWS[0][1],
        4: prose(4, 200),
        5: prose(5, 200),
        7: f"{prose(7, 80)} [SECRET] end",
    }
    assert {row.doc_id for row in plan.collect()} == {*cleaned, 9100, 9101, -7, None}
    assert to_multiset(
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "store"))
    ) == to_multiset(plan)
    assert read_stage_output("secret_scan") == cleaned


def test_empty_input_returns_no_batches(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()


def test_downstream_stages_handle_null_and_empty_text(spark):
    docs = make_corpus_df(spark, [(1, None), (2, ""), (3, " \n"), (4, " \n")])
    assert to_multiset(corpus_pipeline.line_dedup(spark, docs, "")) == to_multiset(docs)
    token_counts = corpus_pipeline.packing(spark, docs, "").select("doc_id", "n_tokens")
    assert to_multiset(token_counts) == to_multiset(
        (doc_id, 1) for doc_id in (1, 2, 3, 4)
    )
