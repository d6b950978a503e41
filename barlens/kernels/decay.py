"""Exponentially decayed running sums over a stream of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa

_SPOOL_BYTES = 32 * 2**20


def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all of a task's batches before yielding any, spilling to disk as needed.

    If a worker writes output while Spark is still sending input, the socket fills in both
    directions. A single dropped packet can then cause a deadlock.
    """
    if (first := next(batches, None)) is None:
        return
    with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
        with pa.ipc.new_stream(spool, first.schema) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)


def compute_decayed_sums(
    batches: Iterable[pa.RecordBatch],
    decay_specs: Mapping[str, tuple[float, str, int]],
    reset_col: str,
) -> Iterator[pa.RecordBatch]:
    """Replace each column in ``decay_specs`` with its exponentially decayed running sum.

    ``decay_specs`` maps a column to its per-step decay factor, its step counter column, and the
    step after which decay begins. Sums reset on rows where ``reset_col`` is true. Only one batch
    is held in memory at a time.
    """
    state = dict.fromkeys(decay_specs, (0.0, 0))
    for batch in filter(len, batches):
        no_reset = ~batch[reset_col].to_numpy(zero_copy_only=False)
        columns = dict(zip(batch.schema.names, batch.columns))
        for name, (decay, step_col, seed_step) in decay_specs.items():
            last_sum, last_step = state[name]
            steps = np.maximum(batch[step_col].fill_null(0).to_numpy(), seed_step)
            gaps = np.diff(steps, prepend=last_step)
            factors = np.power(
                decay, gaps, out=no_reset * decay, where=no_reset & (gaps != 1)
            )
            sums = linear_scan(factors, batch[name].to_numpy(), last_sum)
            columns[name], state[name] = pa.array(sums), (sums[-1], steps[-1])
        yield pa.RecordBatch.from_pydict(columns, schema=batch.schema)


def linear_scan(factors: np.ndarray, terms: np.ndarray, start: float) -> np.ndarray:
    """Solve ``y[i] = factors[i] * y[i - 1] + terms[i]`` with a recursive-doubling prefix scan.

    A zero factor resets the recurrence, even if earlier values overflowed.
    """
    factors = np.concatenate(([0.0], factors))
    sums = np.concatenate(([start], terms))
    stride = 1
    with np.errstate(over="ignore", invalid="ignore"):
        while (active := factors[stride:] > 0).any():
            np.add(
                sums[stride:],
                factors[stride:] * sums[:-stride],
                out=sums[stride:],
                where=active,
            )
            factors[stride:] = factors[stride:] * factors[:-stride]
            stride *= 2
    return sums[1:]
