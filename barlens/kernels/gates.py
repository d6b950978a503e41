"""Stateful rate and risk limiters, and functions that apply them to sorted batches.

Timestamps are microseconds since the Unix epoch.
"""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa

CHOSEN = "chosen"
UNSURE = "unsure"
PASSED = "passed"
ACCEPTED = "accepted"

MICROS_PER_DAY = 86_400_000_000


class CooldownLimiter:
    """Rate limiter that enforces a cooldown after each accepted row.

    ``columns`` lists the fields that the limiter reads as row attributes.
    """

    columns: tuple[str, ...] = ()

    def __init__(self, cooldown: int) -> None:
        self.gap = cooldown
        self.opens_at = -math.inf

    def admits(self, row: Any, ts: int) -> bool:
        """Return whether the row would be accepted at ``ts``."""
        return ts >= self.opens_at

    def take(self, row: Any, ts: int) -> None:
        """Accept the row and start the cooldown."""
        self.opens_at = ts + self.gap


class RiskLimiter(CooldownLimiter):
    """Enforces one account's risk rules, including the cooldown between trades.

    A row with a non-null ``held_since`` is saved state rather than an order. It restores the
    account's last trade in a symbol from an earlier batch and is always accepted.
    """

    columns = (
        "symbol",
        "quantity",
        "is_buy",
        "is_valid",
        "is_healthy",
        "max_position_size",
        "max_trades_per_day",
        "held_since",
        "held_position",
        "held_day_trades",
    )

    def __init__(self, cooldown: int) -> None:
        super().__init__(cooldown)
        self.positions: dict[str, int] = {}
        self.day, self.day_trades = None, 0

    def admits(self, row: Any, ts: int) -> bool:
        if row.held_since is not None:
            return True
        has_capacity = not row.is_buy or self.position(row) < row.max_position_size
        can_trade = ts >= self.opens_at and self._trades_on(ts) < row.max_trades_per_day
        return row.is_valid and row.is_healthy and has_capacity and can_trade

    def take(self, row: Any, ts: int) -> None:
        if row.held_since is not None:
            self._record(
                row.symbol, row.held_position, row.held_since, row.held_day_trades
            )
        else:
            self._record(
                row.symbol, self._position_after(row), ts, self._trades_on(ts) + 1
            )

    def position(self, order: Any) -> int:
        """Return the account's position in the order's symbol."""
        return self.positions.get(order.symbol, 0)

    def _position_after(self, order: Any) -> int:
        if order.is_buy:
            return min(self.position(order) + order.quantity, order.max_position_size)
        return self.position(order) - order.quantity

    def _trades_on(self, ts: int) -> int:
        return self.day_trades if ts // MICROS_PER_DAY == self.day else 0

    def _record(self, symbol: str, position: int, ts: int, day_trades: int) -> None:
        self.positions[symbol] = position
        self.opens_at, self.day, self.day_trades = (
            ts + self.gap,
            ts // MICROS_PER_DAY,
            day_trades,
        )


def throttle_rows(
    batches: Iterable[pa.RecordBatch], cooldown: int
) -> Iterator[pa.RecordBatch]:
    """Filter sorted batches to the rows a ``CooldownLimiter`` would accept, using binary search."""
    cooldown_end = np.iinfo(np.int64).min
    for batch in batches:
        timestamps = batch["at"].to_numpy()
        accepted_indices = []
        while (index := np.searchsorted(timestamps, cooldown_end)) < len(timestamps):
            accepted_indices.append(index)
            cooldown_end = timestamps[index] + cooldown
        yield batch.take(pa.array(accepted_indices, pa.int64()))


def evaluate_spans(
    batches: Iterable[pa.RecordBatch],
    key: str,
    limiter_factory: Callable[[], CooldownLimiter],
) -> Iterator[pa.RecordBatch]:
    """Append a ``verdict`` to sorted spans of equivalent rows, each represented by its first row.

    A span is ``UNSURE`` if the cooldown expires between its first row and its ``last_at``. The scan
    then speculatively assumes that one of its rows arrived exactly at expiry, so it can also find
    later ``UNSURE`` spans. If no span is ``UNSURE``, the result is exact.
    """
    pending_limiter, pending_span = None, None
    for batch, spans in _pair_with_limiters(
        batches, [key], ["at", "last_at"], limiter_factory
    ):
        verdicts = []
        for limiter, span in spans:
            if limiter is pending_limiter and span.at >= limiter.opens_at:
                limiter.take(pending_span, limiter.opens_at)
                pending_limiter = None
            if span.at < limiter.opens_at <= span.last_at:
                verdicts.append(UNSURE)
                if limiter.admits(span, limiter.opens_at):
                    pending_limiter, pending_span = limiter, span
            elif limiter.admits(span, span.at):
                verdicts.append(CHOSEN)
                limiter.take(span, span.at)
            else:
                verdicts.append(PASSED)
        yield batch.append_column("verdict", pa.array(verdicts, pa.string()))


def _pair_with_limiters(
    batches: Iterable[pa.RecordBatch],
    group_cols: Sequence[str],
    columns: Sequence[str],
    limiter_factory: Callable[[], CooldownLimiter],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[CooldownLimiter, Any]]]]:
    """Pair each row with its group's limiter, preserving limiter state across batches."""
    current_key, limiter = None, limiter_factory()
    row_type = namedtuple("Row", [*columns, *limiter.columns])
    for batch in batches:
        pairs = []
        for key, values in zip(
            _iter_row_tuples(batch, group_cols),
            _iter_row_tuples(batch, row_type._fields),
        ):
            if key != current_key:
                current_key, limiter = key, limiter_factory()
            pairs.append((limiter, row_type._make(values)))
        yield batch, pairs


def _iter_row_tuples(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
    """Iterate over rows as tuples. Converting via pandas is much faster than ``to_pylist``."""
    return zip(
        *(batch[name].to_pandas(integer_object_nulls=True).tolist() for name in names)
    )
