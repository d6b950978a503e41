"""Cumulative volume per price band, with bands that shift as a symbol's price range expands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def cumulative_band_volumes(
    trades: pa.Table, days: pa.Table, num_bands: int, tolerance: float
) -> pa.Table:
    """Compute the cumulative volume per band of one segment's ``trades`` for each of ``days``.

    Totals are updated incrementally. Earlier trades are re-binned only on days when the price
    range expands.
    """
    trades = trades.sort_by("trade_day")
    days = days.sort_by("trade_day")
    close = trades["close"].to_numpy()
    volume = trades["volume"].to_numpy()
    ends = np.searchsorted(
        trades["trade_day"].to_numpy(), days["trade_day"].to_numpy(), "right"
    )
    grids = list(zip(days["base"].to_pylist(), days["width"].to_pylist()))
    totals = np.zeros((len(grids), num_bands))
    for day, (base, width) in enumerate(grids):
        start = 0
        if day and grids[day] == grids[day - 1]:
            start, totals[day] = ends[day - 1], totals[day - 1]
        if start < ends[day]:
            pending = slice(start, ends[day])
            band = (
                np.fmin(
                    np.fmax(np.ceil((close[pending] - base) / width - tolerance), 1),
                    num_bands,
                )
                - 1
            )
            totals[day] += np.bincount(band.astype(int), volume[pending], num_bands)
    volumes = pa.FixedSizeListArray.from_arrays(totals.ravel(), num_bands).cast(
        pa.list_(pa.float64())
    )
    return days.select(["symbol", "trade_day", "base", "width"]).append_column(
        "volumes", volumes
    )
