"""Tokenise each distinct word once, for tokenizers whose tokens never cross a word boundary."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The cache is cleared once it exceeds this size, which is about a million words.
CACHE_BYTES = 40 * 2**20

_WORD_BATCH_SIZE = 256
_PROBE_TEXT = (
    " It's  two\twords,\r\nthen\x0b3 more\x0c. So: one; two! Three? Four.five... "
)


class WordCache:
    """Caches each word's token ids as a byte string of little-endian 32-bit integers.

    Two Arrow arrays use a fifth of the memory of a dict and need only one lookup per batch.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def joined_ids(self, word_lists: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated token ids for each list of words."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        encoded = word_lists.values.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)
        ids_per_word = self._ids.take(cache_indices).take(encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        )

    def _entries(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any words not yet cached."""
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.array(
            self._encode(misses.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, ids])
        pa.default_memory_pool().release_unused()
        return cache_indices


class TextEncoder:
    """Encodes text with a tokenizer from the Hugging Face ``tokenizers`` library.

    Words are cached if the tokenizer ignores whitespace and splits punctuation from letters.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        cache = WordCache(self._word_ids)
        cached_ids = cache.joined_ids(_words(pa.array([_PROBE_TEXT]))).to_pylist()
        self._cache = (
            cache if cached_ids == [self._text_ids(_PROBE_TEXT).tobytes()] else None
        )

    def encode(self, texts: pa.StringArray, eos_id: int) -> pa.BinaryArray:
        """Return each text's token ids followed by ``eos_id``, as little-endian 32-bit integers."""
        if self._cache:
            ids = self._cache.joined_ids(_words(texts))
        else:
            ids = pa.array(
                [self._text_ids(text).tobytes() for text in texts.to_pylist()]
            )
        return pc.binary_join_element_wise(ids, eos_id.to_bytes(4, "little"), b"")

    def _text_ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")

    def _word_ids(self, words: Sequence[str]) -> Iterator[bytes]:
        """Encode each word, batching alphabetic words separately so they can use the fast path."""
        alpha, non_alpha = (
            self._in_groups(fn(str.isalpha, words)) for fn in (filter, filterfalse)
        )
        return (next(alpha if word.isalpha() else non_alpha) for word in words)

    def _in_groups(self, words: Iterable[str]) -> Iterator[bytes]:
        for batch in batched(words, _WORD_BATCH_SIZE):
            ids, ends = self._ids_and_word_ends(batch)
            packed = ids.tobytes()
            yield from [
                packed[start:stop]
                for start, stop in pairwise([0, *(4 * ends).tolist()])
            ]

    def _ids_and_word_ends(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each word's end offset.

        The library's word tracking doubles encoding time, so end-of-word suffixes are tried first.
        """
        if self._ends_word.any() and "".join(words).isalpha():
            ids = self._text_ids(" ".join(words))
            if len(last_token_indices := np.flatnonzero(self._ends_word[ids])) == len(
                words
            ):
                return ids, last_token_indices + 1
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), "right")
        return np.array(encoding.ids, "<u4"), ends


def _words(texts: pa.StringArray) -> pa.ListArray:
    spaced = pc.replace_substring_regex(texts, "([a-z])([.,;:!?])", r"\1 \2")
    return pc.ascii_split_whitespace(spaced)
