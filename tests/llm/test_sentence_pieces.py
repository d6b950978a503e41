"""Test the backtracking encoder and the decoder against the sentencepiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barlens.llm.corpus import resolve_tokenizer_path
from barlens.llm.kernels.pieces import PieceCodec
from barlens.llm.plans import PIECE_MODEL
from barlens.llm.sentence_pieces import decode, encode
from barlens.sources.workspace import create_small_df
from tests.llm.support import to_multiset, make_corpus_df, make_edge_case_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL).read_bytes())


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" ▁\n\r=-*aeinst😀", max_size=80))
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_encodes_full_vocabulary_concatenated_pieces_and_runs_with_tied_scores(
    codec, library
):
    rng = random.Random(7)
    pieces = library.id_to_piece(list(range(len(library))))
    texts = [*pieces, *("".join(rng.choices(pieces, k=4)) for _ in range(5000))]
    texts += [
        f"{char * n}{suffix}"
        for char in " =-a."
        for n in range(70)
        for suffix in ("", "the")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 229, 153, 132])
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_encodes_and_decodes_edge_case_rows(spark, library):
    rows = [*make_edge_case_rows(), (1, " " * 50_001)]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded_rows = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded_rows]
    assert to_multiset(
        encode(make_corpus_df(spark, rows), model_path, decoded=True)
    ) == to_multiset(expected)
    texts = [(doc_id, text) for doc_id, _, text in expected]
    assert to_multiset(
        decode(encode(make_corpus_df(spark, rows), model_path), model_path)
    ) == to_multiset(texts)


def test_decode_handles_null_and_out_of_range_ids(spark, library):
    rows = [(1, None), (2, []), (3, [264, None, -1, 32_000])]
    tokens = create_small_df(spark, rows, "doc_id long, ids array<int>")
    decoded = decode(tokens, resolve_tokenizer_path(PIECE_MODEL))
    assert to_multiset(decoded) == to_multiset(
        [(1, ""), (2, ""), (3, library.decode([264, 0, 0, 0]))]
    )


def test_empty_input_returns_empty_output(spark):
    assert encode(
        make_corpus_df(spark, []), resolve_tokenizer_path(PIECE_MODEL)
    ).isEmpty()
