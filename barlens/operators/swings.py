"""Derive levels from recent price action: swing points, their clusters, and range retracements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlens.functions.formulas import aggregate, derive, passthrough_formulas
from barlens.functions.price_levels import (
    cluster_end_indices,
    ranked_clusters,
    retracement_levels,
)
from barlens.operators.bars import BAR_KEY, recent_bars, recent_bars_by_day
from barlens.operators.skew import HotKeys
from barlens.operators.studies import BAR_NO, BAR_WINDOW, Study, mask_warmup

# A swing point is a strict extreme relative to this many bars on either side.
SWING_NEIGHBOUR_BARS = 2
# Levels are computed from the swings of this many recent bars.
SWING_LOOKBACK = 100
RETRACEMENT_PERIOD = 20

# Number of bars that ``compute_price_action`` needs, including the latest one.
PRICE_ACTION_BARS = SWING_LOOKBACK + SWING_NEIGHBOUR_BARS

SWING_COLUMN_BY_SIDE = {"support": "swing_low", "resistance": "swing_high"}
SIDES = tuple(SWING_COLUMN_BY_SIDE)
SWING_LEVELS = {
    f"price_{side}_{rank}": f"get({side}, {rank - 1}).level"
    for side in SIDES
    for rank in (1, 2, 3)
}

_BY_SYMBOL = "PARTITION BY symbol ORDER BY bar_ts"


def swing_points() -> Study:
    """Build the ``swing_high``/``swing_low`` study: the high or low if a strict extreme, else 0."""
    swing_exprs = _swing_exprs(BAR_WINDOW)
    return Study(
        passthrough_formulas(swing_exprs),
        [swing_exprs],
        before=SWING_NEIGHBOUR_BARS,
        after=SWING_NEIGHBOUR_BARS,
    )


def retracements(period: int = RETRACEMENT_PERIOD) -> Study:
    """Build a study of the rolling ``highest_high``, ``lowest_low`` and retracement levels."""
    range_exprs = _rolling_range_exprs(BAR_WINDOW, period)
    return Study(
        passthrough_formulas(range_exprs) | retracement_levels(),
        [range_exprs],
        before=period - 1,
    )


def compute_price_action(
    bars_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return each symbol's latest bar, its trailing range, and its sorted recent swing prices."""
    return summarise_recent_bars(recent_bars(bars_df, PRICE_ACTION_BARS, hot_keys))


def summarise_recent_bars(recent_df: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Summarise price action from each symbol's last ``PRICE_ACTION_BARS`` bars with ``recency``.

    The oldest bars serve only as neighbours: they lack enough preceding bars to be swings.
    """
    return summarise_swings(
        derive(recent_df, _swing_exprs(_BY_SYMBOL)), **extra_aggregates
    )


def summarise_swings(swings_df: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Summarise price action from any number of bars with ``recency`` and ``swing_points``."""

    def range_agg_expr(agg_expr: str) -> str:
        filtered_agg = f"{agg_expr} FILTER (WHERE recency <= {RETRACEMENT_PERIOD})"
        return f"if(count(*) >= {RETRACEMENT_PERIOD}, {filtered_agg}, NULL)"

    last_bar_exprs = {
        name: f"min_by({name}, recency)" for name in ("bar_ts", "high", "low", "close")
    }
    range_exprs = {
        "highest_high": range_agg_expr("max(high)"),
        "lowest_low": range_agg_expr("min(low)"),
    }
    aggregates = last_bar_exprs | range_exprs | _swing_list_exprs() | extra_aggregates
    recent_swing_exprs = {
        name: f"if(recency <= {SWING_LOOKBACK}, {name}, 0)"
        for name in SWING_COLUMN_BY_SIDE.values()
    }
    return aggregate(derive(swings_df, recent_swing_exprs), ["symbol"], aggregates)


def compute_daily_price_action(bars_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute price action as of the end of each ``trade_day``, without lookahead.

    Only the last ``PRICE_ACTION_BARS`` bars of each day can affect an end-of-day result. Dropping
    the rest bounds a symbol's row count by the number of days, regardless of bar frequency.
    """
    range_exprs = _rolling_range_exprs(_BY_SYMBOL, RETRACEMENT_PERIOD)
    swings_df = derive(
        recent_bars_by_day(bars_df, PRICE_ACTION_BARS, hot_keys),
        {BAR_NO: f"row_number() OVER ({_BY_SYMBOL})"},
        _swing_exprs(_BY_SYMBOL) | range_exprs,
    )
    confirmed_swing_exprs = _swing_list_exprs(
        f"""OVER (PARTITION BY symbol ORDER BY {BAR_NO}
            RANGE BETWEEN {SWING_LOOKBACK - 1} PRECEDING AND {SWING_NEIGHBOUR_BARS} PRECEDING)"""
    )
    relevant_bars_df = swings_df.filter(
        "recency = 1 OR swing_high > 0 OR swing_low > 0"
    )
    end_of_day_df = derive(relevant_bars_df, confirmed_swing_exprs).filter(
        "recency = 1"
    )
    return end_of_day_df.select(
        *BAR_KEY,
        "trade_day",
        "high",
        "low",
        "close",
        *range_exprs,
        *confirmed_swing_exprs,
    )


def compute_level_clusters(price_action_df: DataFrame) -> DataFrame:
    """Return one ranked row per symbol, side and swing cluster from ``compute_price_action``."""
    return (
        _with_clusters(price_action_df)
        .unpivot("symbol", list(SIDES), "side", "clusters")
        .selectExpr("symbol", "side", "posexplode(clusters) AS (index, cluster)")
        .selectExpr("symbol", "side", "index + 1 AS place", "cluster.*")
    )


def with_swing_levels(price_action_df: DataFrame) -> DataFrame:
    """Add ``SWING_LEVELS``, each side's most touched levels, to ``compute_price_action`` output."""
    return derive(_with_clusters(price_action_df), SWING_LEVELS).drop(*SIDES)


def _with_clusters(price_action_df: DataFrame) -> DataFrame:
    end_index_exprs = {
        f"{side}_ends": cluster_end_indices(f"{side}_swings") for side in SIDES
    }
    cluster_exprs = {
        side: ranked_clusters(f"{side}_swings", f"{side}_ends") for side in SIDES
    }
    return derive(price_action_df, end_index_exprs, cluster_exprs).drop(
        *end_index_exprs
    )


def _swing_exprs(window: str) -> dict[str, str]:
    offsets = [
        offset
        for offset in range(-SWING_NEIGHBOUR_BARS, SWING_NEIGHBOUR_BARS + 1)
        if offset
    ]

    def swing_expr(price_col: str, operator: str) -> str:
        conditions = (
            f"{price_col} {operator} lag({price_col}, {offset}) OVER ({window})"
            for offset in offsets
        )
        return f"if({' AND '.join(conditions)}, {price_col}, 0)"

    return {"swing_high": swing_expr("high", ">"), "swing_low": swing_expr("low", "<")}


def _swing_list_exprs(over_clause: str = "") -> dict[str, str]:
    return {
        f"{side}_swings": f"sort_array(collect_list(if({price_col} > 0, {price_col}, NULL)) {over_clause})"
        for side, price_col in SWING_COLUMN_BY_SIDE.items()
    }


def _rolling_range_exprs(window: str, period: int) -> dict[str, str]:
    over_clause = f"OVER ({window} ROWS {period - 1} PRECEDING)"
    return {
        "highest_high": mask_warmup(period, f"max(high) {over_clause}"),
        "lowest_low": mask_warmup(period, f"min(low) {over_clause}"),
    }
