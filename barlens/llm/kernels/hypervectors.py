"""Encode texts as hypervectors of their letter trigrams (Joshi, Halseth and Kanerva, 2016)."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from barlens.llm.kernels.batches import slice_batches

UNDETERMINED = "und"

_GRAM, _CODE_BITS, _SPACE = 3, 21, ord(" ")
# Batch sizes for bundling texts and trigrams, chosen to keep the intermediate matrices small.
_TEXTS, _GRAMS = 128, 256


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes text using a random bipolar (+1/-1) vector per letter, deterministic given the seed.

    A trigram binds (multiplies) its letter vectors, each rotated by its position. A text bundles
    (sums) its trigram vectors. Encoding is case-insensitive and treats non-letters as spaces.
    """

    dimensions: int = 2048
    seed: int = 42

    def profiles(self, texts: Sequence[str]) -> np.ndarray:
        """Return one integer-valued vector per text, all zeros if the text has no letters."""
        return self._bundles(texts, np.arange(len(texts)))

    def language_sums(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the profiles by ``lang``. The sums are exact, so they do not depend on row order."""
        sums: dict[str, np.ndarray] = {}
        for batch in _limit_batch_rows(batches):
            labels = batch["lang"].dictionary_encode()
            bundles = self._bundles(
                batch["text"].to_pylist(), labels.indices.to_numpy()
            )
            for lang, bundle in zip(labels.dictionary.to_pylist(), bundles):
                sums[lang] = sums.get(lang, 0) + bundle.astype(np.int64)
        for lang, bundle in sums.items():
            yield pa.record_batch({"lang": [lang], "profile": [bundle]})

    def predictions(
        self, prototypes: Mapping[str, Sequence[int]], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Predict each text's language from the nearest prototype, scored by cosine similarity."""
        candidates = dict(sorted(prototypes.items())) or {
            UNDETERMINED: [0] * self.dimensions
        }
        langs = np.array(list(candidates), object)
        unit_prototypes = _l2_normalise(np.array(list(candidates.values()), float))
        for batch in _limit_batch_rows(batches):
            profiles = self.profiles(batch["text"].to_pylist())
            similarities = _l2_normalise(profiles) @ unit_prototypes.T
            preds = np.where(
                profiles.any(axis=1), langs[similarities.argmax(axis=1)], UNDETERMINED
            )
            scores = similarities.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": preds, "score": scores}
            )

    def _bundles(self, texts: Sequence[str], groups: np.ndarray) -> np.ndarray:
        """Sum the text vectors by group, as a matrix product of trigram weights and vectors."""
        grams, weights = zip(*map(self._trigrams, texts))
        encoded = pa.array(np.concatenate(grams)).dictionary_encode()
        vocab = encoded.dictionary.to_numpy()
        gram_groups = np.repeat(groups, list(map(len, grams)))
        matrix = np.zeros((len(vocab), groups.max() + 1), np.float32)
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * matrix.shape[1] + gram_groups
        )
        np.add.at(matrix.reshape(-1), flat_indices, np.concatenate(weights))
        negative_weights = np.zeros((matrix.shape[1], self.dimensions), np.float32)
        for start in range(0, len(vocab), _GRAMS):
            chunk = slice(start, start + _GRAMS)
            negative_weights += matrix[chunk].T @ self._bound_signs(
                vocab[chunk]
            ).astype(np.float32)
        return matrix.sum(axis=0, dtype=float)[:, None] - 2 * negative_weights

    def _trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct trigrams as packed code points, with weights ``round(sqrt(count))``.

        The square root prevents a few very frequent trigrams from dominating the profile.
        """
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_letter = self._is_letter[code_points]
        keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        symbols = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.int64)
        packed = (
            symbols[:-2] << 2 * _CODE_BITS | symbols[1:-1] << _CODE_BITS | symbols[2:]
        )
        grams, counts = np.unique(packed, return_counts=True)
        return grams, np.sqrt(counts, dtype=np.float32).round()

    def _bound_signs(self, grams: np.ndarray) -> np.ndarray:
        """Return trigram vectors as sign bits (1 means -1), so multiplication becomes XOR."""
        bits = 0
        for shift in range(_GRAM):
            code_points = (grams >> shift * _CODE_BITS) % (1 << _CODE_BITS)
            distinct, inverse = np.unique(code_points, return_inverse=True)
            bits ^= np.array(
                [self._rotations(code)[shift] for code in distinct.tolist()]
            )[inverse]
        return np.unpackbits(bits, axis=1, count=self.dimensions)

    def _rotations(self, code: int) -> list[np.ndarray]:
        if code not in self._letters:
            signs = np.random.default_rng([self.seed, code]).integers(
                2, size=self.dimensions
            )
            self._letters[code] = [
                np.packbits(np.roll(signs, shift)) for shift in range(_GRAM)
            ]
        return self._letters[code]

    @cached_property
    def _letters(self) -> dict[int, list[np.ndarray]]:
        return {}

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )


def _limit_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for start in range(0, len(batch), _TEXTS):
            yield batch.slice(start, _TEXTS)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
