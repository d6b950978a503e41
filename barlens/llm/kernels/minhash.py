"""Shingling, MinHash signatures and exact verification of near-duplicate candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from barlens.llm.kernels.batches import slice_batches

# Keep only the low bytes of each MinHash value. Collisions add candidates but never drop any.
MINIMUM_BYTES = 2
# Maximum probability that the signature comparison rejects a pair exactly at the threshold.
VERIFICATION_FALSE_NEGATIVE_RATE = 1e-9

_SHINGLE_BATCH_SIZE = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Finds near-duplicate texts, whose shingle sets have Jaccard similarity >= ``percent``.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, with ASCII
    letters lowercased. A signature holds the minima of ``bands * rows`` multiply-add-shift hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    @property
    def size(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to be compared exactly."""
        n, p = self.size, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= VERIFICATION_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles of a UTF-8 encoded text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, deduplicated 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for start in range(1, width):
            mixed = (hashes ^ (hashes >> 29)) * _ODD_MULTIPLIER
            hashes = mixed + word_hashes[start : start + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, hashes: np.ndarray) -> bytes:
        """Compute the MinHash signature: the minimum of each hash function over the shingles."""
        multipliers, offsets = self._hash_functions
        min_hashes = np.full(self.size, np.iinfo(np.uint64).max)
        keys = hashes & 0xFFFFFFFF
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            values = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
            values += offsets
            np.minimum(min_hashes, values.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype(f"<u{MINIMUM_BYTES}").tobytes()

    def are_linked(self, left: set, right: set) -> bool:
        """Return whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, 128-bit digest and MinHash signature of each text's shingle set."""
        for batch in slice_batches(batches):
            shingle_sets = [
                self.shingle_hashes(text) for text in _to_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                    ],
                    "signature": [self.signature(hashes) for hashes in shingle_sets],
                }
            )

    def postings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode ``text`` into one row per ``shingle``, each with the text's ``n_shingles``."""
        for batch in slice_batches(batches):
            shingle_sets = [
                self.shingle_hashes(text) for text in _to_utf8_bytes(batch["text"])
            ]
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            docs = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            exploded = docs.take(np.repeat(np.arange(len(shingle_sets)), sizes))
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    def confirmed_links(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the pairs (``a``, ``b``) whose texts ``of_a`` and ``of_b`` are near-duplicates."""
        get_shingles = lru_cache(maxsize=4)(self.shingles)
        for batch in slice_batches(batches, "of_a"):
            pairs = zip(_to_utf8_bytes(batch["of_a"]), _to_utf8_bytes(batch["of_b"]))
            is_duplicate = [
                self.are_linked(get_shingles(a), get_shingles(b)) for a, b in pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_duplicate))

    def likely_in_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows whose signatures make them near-duplicate candidates."""
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._likely_partners(
            tile, tile["component_id"].to_numpy()
        ):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges connecting the components with near-duplicates in a tile.

        Pairs already in the same connected component are skipped.
        """
        texts = _to_utf8_bytes(tile["text"])
        components = tile["component_id"].to_numpy().copy()
        get_shingles = cache(lambda row: self.shingles(texts[row]))
        edges = []
        for row, candidates in self._likely_partners(tile, components):
            for candidate in candidates:
                src, dst = components[row], components[candidate]
                if src != dst and self.are_linked(
                    get_shingles(row), get_shingles(candidate)
                ):
                    edges.append((src, dst))
                    components[components == dst] = src
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    def _likely_partners(
        self, tile: pa.Table, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield row indices with their candidates: similar signatures in other components.

        A tile holds either one block of an LSH bucket or two blocks compared against each other.
        A pair that shares several buckets is handled only in the bucket of its first matching band.
        """
        block = tile["block"].to_numpy()
        band = tile["band"].to_numpy()
        min_hashes = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), f"<u{MINIMUM_BYTES}"
        )
        min_hashes = min_hashes.reshape(-1, self.bands, self.rows)
        is_pending = block == tile["high_block"][0].as_py()
        for row in np.flatnonzero(block == tile["low_block"][0].as_py()):
            is_pending[row] = False
            others = np.flatnonzero(is_pending & (components != components[row]))
            matches = min_hashes[others] == min_hashes[row]
            is_first_band = matches.all(axis=2).argmax(axis=1) == band[row]
            if len(
                candidates := others[
                    is_first_band & (matches.sum(axis=(1, 2)) >= self.least_agreement)
                ]
            ):
                yield row, candidates

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.size, 1), dtype="u8"
        )


def _to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()
