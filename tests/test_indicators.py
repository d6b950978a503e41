"""Tests for study composition and accuracy on histories much longer than the lookback window."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlens.functions.formulas import derive
from barlens.kernels.decay import linear_scan
from barlens.operators import indicators
from barlens.operators.bars import (
    find_hot_symbols,
    prune_hot_symbol_history,
    repair_ranges,
)
from barlens.operators.studies import compute_study, estimate_latest
from barlens.plans.indicators import LOOKBACK_BARS
from barlens.plans.inputs import read_bars
from barlens.settings import MIN_SEGMENT_ROWS
from tests.support import assert_same, create_session_with_settings

LENGTH, SEGMENT_ROWS = 70_000, 20_000


@pytest.fixture(scope="module")
def closes():
    """Return a random walk with flat periods across a segment boundary and at the end."""
    steps = np.random.default_rng(1).normal(size=LENGTH).round(2)
    steps[38_000:42_000] = steps[-3_000:] = 0
    return pd.Series(5_000 + steps.cumsum())


def write_price_series(path, closes) -> None:
    timestamps = pd.date_range("2024-01-01", periods=len(closes), freq="min", unit="us")
    prices = {"open": closes, "high": closes + 1, "low": closes - 1, "close": closes}
    pd.DataFrame(
        {"symbol": "LONG", "bar_ts": timestamps, **prices, "volume": 1.0}
    ).to_parquet(path)


@pytest.fixture(scope="module")
def long_bars(spark, closes, tmp_path_factory):
    path = tmp_path_factory.mktemp("long") / "bars.parquet"
    write_price_series(path, closes)
    return create_session_with_settings(
        spark, {MIN_SEGMENT_ROWS: SEGMENT_ROWS}
    ).read.parquet(str(path))


def reference_smoothed_average(
    values: pd.Series, period: int, alpha: float, seed_bar: int
) -> pd.Series:
    """Compute an SMA-seeded exponential moving average sequentially over the full history."""
    result = np.full(len(values), np.nan)
    result[seed_bar - 1] = values[seed_bar - period : seed_bar].mean()
    for index, value in enumerate(values[seed_bar:], seed_bar):
        result[index] = result[index - 1] + alpha * (value - result[index - 1])
    return pd.Series(result)


def test_segmented_study_matches_sequential_reference(long_bars, closes):
    """The slow EMA still depends on bars from three segments earlier."""
    study = (
        indicators.rsi()
        + indicators.macd()
        + indicators.obv()
        + indicators.ema([25_000])
    )
    assert find_hot_symbols(long_bars).segments
    change = closes.diff()
    gain, loss = (
        reference_smoothed_average(delta.clip(lower=0), 14, 1 / 14, 15)
        for delta in (change, -change)
    )
    macd_line = reference_smoothed_average(
        closes, 12, 2 / 13, 26
    ) - reference_smoothed_average(closes, 26, 2 / 27, 26)
    result = compute_study(long_bars, study).toPandas().sort_values("bar_ts")
    np.testing.assert_allclose(result.rsi, 100 * gain / (gain + loss), atol=1e-9)
    np.testing.assert_allclose(
        result.macd_signal, reference_smoothed_average(macd_line, 9, 0.2, 34), atol=1e-9
    )
    np.testing.assert_allclose(
        result.ema_25000, reference_smoothed_average(closes, 25_000, 2 / 25_001, 25_000)
    )
    np.testing.assert_array_equal(result.obv, np.sign(change).fillna(1).cumsum())


def test_latest_estimate_from_pruned_history_matches_full_history(long_bars):
    pruned_df = prune_hot_symbol_history(
        long_bars.union(long_bars), find_hot_symbols(long_bars), 12_000
    )
    assert 12_000 <= pruned_df.distinct().count() < 1.2 * 12_000
    study = indicators.ema([200]) + indicators.rsi() + indicators.adx()
    expected = compute_study(long_bars, study).toArrow().sort_by("bar_ts")[-1:]
    assert_same(estimate_latest(long_bars, study, LOOKBACK_BARS), expected)


def decimal_wilder_average(values: list, seed_count: int) -> list[Decimal]:
    """Compute Wilder's moving average using Decimal to avoid double-precision underflow."""
    values = list(map(Decimal, values))
    seed = sum(values[:seed_count]) / 14
    return list(
        accumulate(
            values[seed_count:], lambda acc, x: (13 * acc + x) / 14, initial=seed
        )
    )


def test_study_supports_multiple_periods_per_indicator(long_bars, closes):
    fast_rsi = indicators.rsi(3).then({"quick_rsi": "$rsi"})
    study = (
        indicators.sma([1, 21, 47]) + indicators.ema([1]) + indicators.rsi() + fast_rsi
    )
    result = (
        compute_study(long_bars.where("bar_ts < '2024-01-02'"), study)
        .toArrow()
        .sort_by("bar_ts")
    )
    first_day_closes = closes[: result.num_rows]
    means = {f"sma_{n}": first_day_closes.rolling(n).mean() for n in (1, 21, 47)} | {
        "ema_1": first_day_closes
    }
    assert_same(
        result.select(["bar_ts", *means]),
        pa.table({"bar_ts": result["bar_ts"], **means}),
    )
    assert (result["quick_rsi"].null_count, result["rsi"].null_count) == (3, 14)


def test_combining_studies_rejects_duplicate_output_columns():
    with pytest.raises(ValueError, match="rsi"):
        indicators.rsi(14) + indicators.rsi(7)


def test_error_lists_missing_columns(long_bars):
    with pytest.raises(ValueError, match="low, volume"):
        compute_study(long_bars.drop("low", "volume"), indicators.sma())


def test_repair_ranges_is_idempotent(spark, odd_dir):
    repaired_df = repair_ranges(read_bars(spark, odd_dir))
    assert not repaired_df.where("repaired").isEmpty()
    assert repair_ranges(repaired_df).where("repaired").isEmpty()


@given(
    st.lists(st.tuples(st.floats(0, 1), st.floats(-1e3, 1e3)), min_size=1),
    st.floats(-1e3, 1e3),
)
def test_prefix_scan_matches_sequential_loop(steps, initial):
    expected = [initial]
    for factor, term in steps:
        expected.append(factor * expected[-1] + term)
    np.testing.assert_allclose(
        linear_scan(*np.array(steps).T, initial), expected[1:], atol=1e-8
    )
