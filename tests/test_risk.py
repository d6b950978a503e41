"""Tests for order risk checks and throttling against sequential references on high-volume input."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from operator import itemgetter
from random import Random

import pytest
from barlens.operators.throttle import MAX_SPAN_SPLITS, throttle_timestamps
from barlens.settings import TradingRules
from barlens.sources.workspace import create_small_df
from barlens.streaming.orders import OrderGate
from tests.odd_tables import to_delivery_log
from tests.support import make_input_df, create_session_with_settings

RULES = TradingRules(max_position_size=3, max_trades_per_day=8, cool_down_seconds=420)
MIDNIGHT = datetime(2025, 1, 3)


def reference_decisions(orders: list[tuple]) -> dict[int, tuple]:
    """Compute the expected decisions for a single account's valid orders, keyed by order ID."""
    positions = Counter()
    daily_trade_counts = Counter()
    last_trade_ts = datetime.min
    decisions = {}
    for order in sorted(set(orders), key=itemgetter(2, 0)):
        order_id, _, order_ts, symbol, action, quantity, _, health = order
        remaining_capacity = RULES.max_position_size - positions[symbol]
        violations = {
            "daily_limit": daily_trade_counts[order_ts.date()]
            >= RULES.max_trades_per_day,
            "circuit_breaker": health < RULES.circuit_breaker_health,
            "position_limit": action == "BUY" and remaining_capacity <= 0,
            "cool_down": (order_ts - last_trade_ts).total_seconds()
            < RULES.cool_down_seconds,
        }
        decision = next(filter(violations.get, violations), "accepted")
        filled = 0
        if decision == "accepted":
            filled = min(quantity, remaining_capacity) if action == "BUY" else quantity
            last_trade_ts = order_ts
            positions[symbol] += filled if action == "BUY" else -filled
            daily_trade_counts[order_ts.date()] += 1
        decisions[order_id] = (decision, filled, positions[symbol])
    return decisions


def collect_decisions(decisions_df) -> dict[int, tuple]:
    rows = decisions_df.select(
        "order_id", "decision", "filled", "position_after"
    ).collect()
    assert len(rows) == len({row.order_id for row in rows})
    return {row.order_id: row[1:] for row in rows}


@pytest.fixture(scope="module")
def burst():
    """Generate one account's orders in the hours around midnight, with many tied timestamps."""
    rng = Random(3)
    return to_delivery_log(
        (
            1,
            MIDNIGHT + timedelta(seconds=rng.randrange(-4_000, 4_000)),
            rng.choice("AAB"),
            rng.choices(["BUY", "SELL"], [30, 1])[0],
            rng.choice([1, 2]),
            None,
            rng.choice([1.0, 1.0, 0.2]),
        )
        for _ in range(4_000)
    )


@pytest.fixture(params=["whole", "split"])
def session(request, spark, strained):
    """Return a session; both variants send a key's rows to Python in many small Arrow batches."""
    small_batch_session = create_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 61}
    )
    return strained if request.param == "split" else small_batch_session


def test_throttle_matches_reference_with_thousands_of_rows_per_span(session):
    min_gap, rng = 1_000_000, Random(4)
    timestamps = [
        rng.randrange(-3 * min_gap, 3 * min_gap) for _ in range(30 * MAX_SPAN_SPLITS)
    ]
    expected = [min(timestamps)]
    for timestamp in sorted(timestamps):
        if timestamp >= expected[-1] + min_gap:
            expected.append(timestamp)
    accepted_df = throttle_timestamps(
        create_small_df(session, zip(timestamps), "at bigint"), min_gap
    )
    assert sorted(row.at for row in accepted_df.collect()) == expected


def make_single_buy_batches(spark, *offsets_seconds: int):
    """Yield a batch with one buy order for each offset from midnight, with IDs starting at 1."""
    for order_id, offset in enumerate(offsets_seconds, start=1):
        order = (
            order_id,
            1,
            MIDNIGHT + timedelta(seconds=offset),
            "A",
            "BUY",
            1,
            9.5,
            1.0,
        )
        yield make_input_df(spark, "order_requests", [order])


def test_late_arriving_order_permanently_revises_streamed_decision(spark, store):
    gate = OrderGate(store, make_input_df(spark, "trading_accounts", []), RULES)
    for batch_id, orders_df in enumerate(make_single_buy_batches(spark, 100, 50, 480)):
        gate(orders_df, batch_id)
    expected = {1: ("cool_down", 0, 1), 2: ("accepted", 1, 1), 3: ("accepted", 1, 2)}
    assert collect_decisions(gate.decisions.read()) == expected
