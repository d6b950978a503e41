"""Tests for token store round trips, random access, and parity with the tokenizers library."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlens.llm.corpus import resolve_tokenizer_path
from barlens.llm.kernels.batches import unpack_id_lists
from barlens.llm.kernels.shards import Shard, write_shard
from barlens.llm.kernels.words import TextEncoder
from barlens.llm.plans import WORD_TOKENIZER
from barlens.llm.token_store import TokenStore
from barlens.sources.workspace import create_small_df
from tests.llm.support import to_multiset, make_corpus_df, make_edge_case_rows, prose

TEXT_FRAGMENTS = [
    *" \n\x0b\x1c\xa0\N{COMBINING ACUTE ACCENT}Σa1.,?",
    "'s",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def write_test_shard(directory, tokens):
    ids = pa.ListArray.from_arrays([0, len(tokens)], tokens.astype(np.int32))
    return directory / write_shard(
        str(directory), pa.table({"doc_id": [1], "ids": ids})
    )


@pytest.mark.parametrize("count", [1, 511, 512, 513, 600_000])
def test_shard_supports_random_access(tmp_path, count):
    rng = np.random.default_rng(count)
    tokens = np.minimum(rng.zipf(1.2, count) - 1, 2**31 - 1)
    shard = Shard(str(write_test_shard(tmp_path, tokens)))
    positions = rng.permutation(count)[:5000]
    assert shard.take(positions).tolist() == tokens[positions].tolist()
    assert np.array_equal(next(shard.documents())["ids"].values, tokens)
    with pytest.raises(IndexError):
        shard.take([count])


def test_shard_compresses_small_ids_and_rejects_corrupt_files(tmp_path):
    tokens = np.where(np.arange(100_000) % 50, 5, 49_000)
    shard_path = write_test_shard(tmp_path, tokens)
    assert [level.width for level in Shard(str(shard_path)).levels] == [3, 13]
    assert shard_path.stat().st_size < 0.6 * len(tokens)
    for content in (shard_path.read_bytes()[:-8], bytes(64)):
        (tmp_path / "damaged").write_bytes(content)
        with pytest.raises(ValueError):
            Shard(str(tmp_path / "damaged"))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizers_library(name):
    tokenizer_json = resolve_tokenizer_path(name).read_bytes()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)

    @settings(deadline=None)
    @given(st.lists(TEXT_STRATEGY, min_size=1))
    def assert_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert (
            unpack_id_lists(encoder.encode(pa.array(["", *texts])[1:], 1)).to_pylist()
            == expected
        )

    assert_ids_match()


def test_corpus_round_trips_in_doc_id_order(scattered, tmp_path):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    store_path = str(tmp_path / "tokens [1]")
    rows = [
        *((n * 7 % 101, prose(n, n)) for n in range(101)),
        (5, "same id"),
        *make_edge_case_rows(),
    ]
    store = TokenStore.write(
        make_corpus_df(scattered, rows), store_path, tokenizer_path, 1, shard_tokens=900
    )
    tokenizer, all_tokens, expected_docs = (
        Tokenizer.from_file(str(tokenizer_path)),
        [],
        [],
    )
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected_docs.append(
            (doc_id, len(all_tokens), ids, zlib.crc32(np.array(ids, "<u4")))
        )
        all_tokens += ids
    Path(store_path, "shards", "left-by-a-lost-task.dac").write_bytes(b"half")
    assert store.manifest().count() > 10
    assert to_multiset(store.documents()) == to_multiset(expected_docs)

    valid_positions = [*range(0, len(all_tokens), 97), 97, len(all_tokens) - 1]
    invalid_positions = [-1, len(all_tokens), 10**12, None]
    positions_df = create_small_df(
        scattered, zip([*valid_positions, *invalid_positions]), "position long"
    )
    expected_tokens = [
        *((pos, all_tokens[pos]) for pos in valid_positions),
        *((pos, None) for pos in invalid_positions),
    ]
    assert to_multiset(store.tokens_at(positions_df)) == to_multiset(expected_tokens)
    with pytest.raises(FileExistsError):
        TokenStore.write(make_corpus_df(scattered, rows), store_path, tokenizer_path, 1)


def test_empty_corpus_produces_empty_store(spark, store):
    token_store = TokenStore.write(
        make_corpus_df(spark, []), store, resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert token_store.documents().isEmpty()
