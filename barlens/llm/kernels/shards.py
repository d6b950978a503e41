"""Token id shards stored as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first. Level 1 holds the first chunk of every
id, level 2 the second chunk of those that need one, and so on. Each level has a bitmap of
continuation bits, and the rank of a bit (the number of set bits before it) is the id's position on
the next level. A rank directory answers rank queries in constant time, so any token can be read
without decoding its neighbours.

File layout, in little-endian 64-bit words:

    magic, document count, count of leading documents with a null id, level count
    per level: chunk width in bits, chunk count
    document ids; the offset of each document's first token, followed by the total token count
    per level: the packed chunks and one padding word; on all but the last level, the bitmap padded
    to 512-bit blocks, and the number of set bits before each block
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from barlens.llm.kernels.batches import split_ranges_by_size

MAGIC = b"BLDAC\x00\x00\x01"

_WORD_DTYPE = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_TOKEN_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class Level:
    """The bit-packed chunks of one level. The last level has an empty bitmap and rank directory."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def read(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at the given positions."""
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, _WORD_DTYPE, self.chunks, strides=1
        )
        bit_offsets = positions * self.width
        shifted = unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(
            np.uint8
        )
        return shifted.astype(np.uint32) & ((1 << self.width) - 1)

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the id at each position has another chunk on the next level."""
        if not len(self.bitmap):
            return np.zeros(len(positions), bool)
        return (
            self.bitmap.view(np.uint8)[positions >> 3]
            >> (positions & 7).astype(np.uint8)
            & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        blocks = positions // _BLOCK_BITS
        mask_widths = (
            positions[:, None] % _BLOCK_BITS - 64 * np.arange(_BLOCK_WORDS)
        ).clip(0, 64)
        masks = ~(~np.uint64(0) << mask_widths.astype(np.uint64))
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] & masks
        )
        return (self.directory[blocks] + popcounts.sum(axis=1)).astype(np.int64)


class Shard:
    """Random-access reader for a shard file. Files on a mounted disk are memory-mapped."""

    def __init__(self, path: str) -> None:
        filesystem, file_path = _locate(path)
        with filesystem.open_input_file(file_path) as file:
            self._rest = np.frombuffer(file.read_buffer(), _WORD_DTYPE)
        if self._next(1).tobytes() != MAGIC:
            raise ValueError(f"{path} is not a token file")
        n_docs, n_null_ids, n_levels = self._next(3).tolist()
        shapes = self._next(2 * n_levels).reshape(-1, 2).tolist()
        self.doc_ids = pa.array(
            self._next(n_docs).view("<i8"), mask=np.arange(n_docs) < n_null_ids
        )
        self.offsets = self._next(n_docs + 1).view("<i8")
        self.levels = []
        for level_number, (width, count) in enumerate(shapes, start=1):
            n_blocks = 0 if level_number == n_levels else count // _BLOCK_BITS + 1
            sizes = (
                _packed_word_count(count, width),
                n_blocks * _BLOCK_WORDS,
                n_blocks,
            )
            self.levels.append(Level(width, *map(self._next, sizes)))

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def take(self, positions: Sequence[int]) -> np.ndarray:
        """Return the token ids at the given positions, in constant time per lookup."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        return self._assemble(indices, consecutive=False)

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield each document's id, start offset (plus ``base_offset``), token ids and checksum."""
        for first_doc, stop_doc in split_ranges_by_size(
            np.diff(self.offsets), _TOKEN_BATCH_SIZE
        ):
            first_token = self.offsets[first_doc]
            stop_token = self.offsets[stop_doc]
            tokens = self._assemble(
                np.arange(first_token, stop_token), consecutive=True
            ).astype("<i4")
            bounds = self.offsets[first_doc : stop_doc + 1] - first_token
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[first_doc:stop_doc],
                    "start": base_offset + self.offsets[first_doc:stop_doc],
                    "ids": pa.ListArray.from_arrays(bounds, tokens),
                    "ids_crc32": [zlib.crc32(tokens[a:b]) for a, b in pairwise(bounds)],
                }
            )

    def _assemble(self, positions: np.ndarray, consecutive: bool) -> np.ndarray:
        """Decode the token ids at the given positions.

        Consecutive positions stay consecutive on every level, so they need one rank query per level.
        """
        ids = np.zeros(len(positions), np.uint32)
        out_indices = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            ids[out_indices] |= level.read(positions) << shift
            continued = np.flatnonzero(level.goes_on(positions))
            if not len(continued):
                break
            out_indices = out_indices[continued]
            shift = shift + level.width
            if consecutive:
                positions = level.rank(positions[:1]) + np.arange(len(continued))
            else:
                positions = level.rank(positions[continued])
        return ids

    def _next(self, n_words: int) -> np.ndarray:
        if n_words > len(self._rest):
            raise ValueError("the token file is cut short")
        section, self._rest = self._rest[:n_words], self._rest[n_words:]
        return section


def write_shard(output_dir: str, documents: pa.Table) -> str:
    """Write ``doc_id`` (nulls first) and ``ids`` to a uniquely named file and return its name."""
    ids = documents["ids"].combine_chunks()
    tokens = ids.flatten().to_numpy().view(np.uint32)
    shapes = optimal_level_shapes(tokens)
    header = [len(ids), documents["doc_id"].null_count, len(shapes), *np.ravel(shapes)]
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    filesystem, path = _locate(output_dir)
    filesystem.create_dir(path)
    file_name = f"{uuid.uuid4().hex}.dac"
    with filesystem.open_output_stream(f"{path}/{file_name}") as file:
        file.write(MAGIC)
        for section in (header, documents["doc_id"].fill_null(0).to_numpy(), offsets):
            file.write(np.array(section, "<i8"))
        for section in _encode_level_sections(tokens, [width for width, _ in shapes]):
            file.write(section)
    return file_name


def optimal_level_shapes(tokens: np.ndarray) -> list[tuple[int, int]]:
    """Return each level's chunk width and count, minimising size by dynamic programming."""
    n_bits = max(1, int(tokens.max(initial=0)).bit_length())
    counts = [
        len(tokens),
        *(np.count_nonzero(tokens >= 1 << bit) for bit in range(1, n_bits)),
    ]
    flag_cost = 1 + 64 / _BLOCK_BITS
    best: dict[int, tuple[float, list]] = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        best[low] = min(
            (
                counts[low] * (high - low + flag_cost * (high < n_bits))
                + best[high][0],
                [(high - low, counts[low]), *best[high][1]],
            )
            for high in range(low + 1, n_bits + 1)
        )
    return best[0][1]


def group_by_token_count(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Group whole documents into tables, flushing once the buffered tokens reach ``limit``."""
    buffered, remaining = [], limit
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                len(batch), int(np.searchsorted(cumulative_tokens, remaining)) + 1
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_tokens[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], limit
    if buffered:
        yield pa.Table.from_batches(buffered)


def _encode_level_sections(
    values: np.ndarray, widths: Sequence[int]
) -> Iterator[np.ndarray]:
    for level_number, width in enumerate(widths, start=1):
        batches = np.split(
            values, range(_TOKEN_BATCH_SIZE, len(values), _TOKEN_BATCH_SIZE)
        )
        packed = np.concatenate([_pack_low_bits(batch, width) for batch in batches])
        yield _pad_to_words(packed, _packed_word_count(len(values), width))
        if level_number < len(widths):
            continuation_mask = values >= 1 << width
            n_words = (len(values) // _BLOCK_BITS + 1) * _BLOCK_WORDS
            bitmap = _pad_to_words(
                np.packbits(continuation_mask, bitorder="little"), n_words
            )
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            yield bitmap
            yield (np.cumsum(popcounts) - popcounts).astype(_WORD_DTYPE)
            values = np.compress(continuation_mask, values) >> width


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    as_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little")


def _pad_to_words(data: np.ndarray, n_words: int) -> np.ndarray:
    return np.pad(data, (0, 8 * n_words - len(data))).view(_WORD_DTYPE)


def _packed_word_count(count: int, width: int) -> int:
    return (count * width + 63) // 64 + 1


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        local_path = path.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(use_mmap=True), local_path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
