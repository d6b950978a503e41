"""SentencePiece BPE encoding, implemented with backtracking instead of iterative merging.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding
of its own concatenated text. It is therefore enough to try the longest piece at each position,
check it against the previous piece, and fall back to shorter ones. Each prefix has a unique
encoding, so a failed position never needs to be retried and the search runs in linear time.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barlens.llm.kernels.batches import unpack_id_lists
from barlens.llm.kernels.words import WordCache

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 2**18
# Control pieces end a run of byte pieces, so they map to a sentinel byte that UTF-8 never uses.
_CONTROL, _ESCAPED_CONTROL = b"\xff", "\udcff"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and no user-defined symbols.

    The sentencepiece library is used only to load the model file and normalise text.
    """

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._scores: dict[str, float] = {}
        self._ids: dict[str | int, bytes] = {}
        self._surfaces = pa.array(
            map(self._read_piece, range(len(self._model))), pa.binary()
        )
        if not all(byte in self._ids for byte in range(256)):
            raise ValueError("the model must have byte fallback")
        merged = [piece for piece in self._scores if len(piece) > 1]
        self._shorter = {piece: self._longest_prefix(piece) for piece in merged}
        self._automaton = ahocorasick.Automaton()
        for piece in merged:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._within_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in merged
        )
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)
        self._words = WordCache(lambda words: map(self._word_ids, words))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalised = map(self._model.normalize, texts.to_pylist())
        if self._within_words:
            # Normalised text has no spaces, so insert one to split on before each run of markers.
            normalised = (
                text.replace("▁", " ▁").replace("▁ ", "▁") for text in normalised
            )
        words = pc.split_pattern(pa.array(normalised, pa.string()), " ")
        return unpack_id_lists(self._words.joined_ids(words))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids.flatten()))
        texts = []
        for row, text_bytes in zip(ids, pc.binary_join(surfaces, b"").to_pylist()):
            text = text_bytes.decode(errors="surrogateescape").replace(
                _ESCAPED_CONTROL, ""
            )
            texts.append(
                _ESCAPED_BYTE_PATTERN.sub(
                    "\ufffd", text[self._opening_spaces(row.values) :]
                )
            )
        return pa.array(texts, pa.string())

    def pieces(self, word: str) -> list[str]:
        """Split normalised text into pieces. An out-of-vocabulary character is its own piece."""
        longest_match = [*word, ""]
        for end_index, (offset, piece) in self._automaton.iter(word):
            longest_match[end_index - offset] = piece
        failed_bitmap = bytearray(len(word) // 8 + 1)
        is_compatible = self._compatible
        longest_prefix = self._shorter
        stack, pos, piece = [""], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                pos, piece = end, longest_match[end]
            elif piece in longest_prefix:
                piece = longest_prefix[piece]
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= len(piece)
        return stack[1:]

    def _merges_back(self, left: str, right: str) -> bool:
        """Return whether BPE merging ``left + right``, best score first, reproduces both pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        while len(symbols) > 1:
            merge_scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(merge_scores)
            if best_score == -math.inf:
                break
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])

    def _word_ids(self, word: str) -> bytes:
        get_id = self._ids.get
        return b"".join(
            [get_id(p) or b"".join(map(get_id, p.encode())) for p in self.pieces(word)]
        )

    def _read_piece(self, piece_id: int) -> bytes:
        """Add a piece to the vocabulary and return the bytes that it decodes to."""
        model = self._model
        piece = self._model.id_to_piece(piece_id)
        if model.is_control(piece_id):
            return _CONTROL
        if model.is_unknown(piece_id):
            return model.decode([piece_id]).encode()
        if model.is_byte(piece_id):
            byte = int(piece[1:-1], 16)
            self._ids[byte] = piece_id.to_bytes(4, "little")
            return bytes([min(byte, _CONTROL[0] - 1)])
        self._ids[piece] = piece_id.to_bytes(4, "little")
        self._scores[piece] = model.get_score(piece_id)
        return piece.replace(SPACE_MARK, " ").encode()

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _opening_spaces(self, ids: pa.Array) -> int:
        """Return 1 if the text starts with the model's dummy prefix space, otherwise 0."""
        for piece_id in (scalar.as_py() for scalar in ids):
            if not self._model.is_control(piece_id):
                has_leading_space = self._model.id_to_piece(piece_id).startswith(
                    SPACE_MARK
                )
                return int(
                    has_leading_space
                    and self._model.normalize("a").startswith(SPACE_MARK)
                )
        return 0
