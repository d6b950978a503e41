"""Split Arrow batches by byte size, since Spark limits them by row count and texts can be long."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling less than ``limit`` plus its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    start_indices = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*start_indices.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes of ``column``, which must be non-null."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def unpack_id_lists(packed: pa.BinaryArray) -> pa.ListArray:
    """Return a zero-copy list view of binary values packed as little-endian 32-bit integers."""
    _, byte_offsets, data = packed.buffers()
    list_offsets = (
        np.frombuffer(byte_offsets, np.int32, len(packed) + 1, 4 * packed.offset) // 4
    )
    return pa.ListArray.from_arrays(
        list_offsets, np.frombuffer(data, "<i4", list_offsets[-1])
    )
