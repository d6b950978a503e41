"""Tests that approximate reports stay within their error bounds."""

from __future__ import annotations

import pytest

from barlens.operators.deliveries import LAG_PERCENTILES
from barlens.plans.monitoring import approx_feed_lag
from tests.support import SqlDefinitions


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_feed_lag_estimates_are_within_error_bounds(spark, data_dir):
    deliveries = SqlDefinitions(data_dir).query(
        """SELECT loaded_at::DATE AS day, symbol,
                  (epoch_us(loaded_at) - epoch_us(bar_ts)) / 1e6 AS lag
           FROM price_bars WHERE bar_ts IS NOT NULL"""
    )
    rows_by_day = dict(iter(deliveries.to_pandas().groupby("day")))
    estimates = approx_feed_lag(spark, data_dir).collect()
    assert sorted(estimate.load_day for estimate in estimates) == sorted(rows_by_day)
    for estimate in estimates:
        lags = rows_by_day[estimate.load_day].lag
        symbol_count = rows_by_day[estimate.load_day].symbol.nunique()
        assert estimate.deliveries == len(lags)
        assert abs(estimate.symbols - symbol_count) <= max(2, 0.05 * symbol_count)
        for column, quantile in LAG_PERCENTILES.items():
            assert (lags < estimate[column]).sum() <= (quantile + 0.005) * len(lags) + 1
            assert (lags <= estimate[column]).sum() >= (quantile - 0.005) * len(
                lags
            ) - 1
