"""SQL formulas for support and resistance levels."""

from __future__ import annotations

from barlens.functions.formulas import is_near

# Fibonacci retracement ratios, measured down from the top of the price range.
RETRACEMENTS = {"fib_382": 0.382, "fib_500": 0.5, "fib_618": 0.618}

# Swing prices with a relative difference below this are clustered into one level.
CLUSTER_TOLERANCE = 0.003


def typical_price(high: str = "high", low: str = "low", close: str = "close") -> str:
    """Build SQL for the mean of high, low and close."""
    return f"(({high} + {low} + {close}) / 3)"


def pivot_levels(
    high: str = "high", low: str = "low", close: str = "close"
) -> dict[str, str]:
    """Build SQL for a period's classic floor pivot, two supports and two resistances."""
    pivot = typical_price(high, low, close)
    return {
        "pivot_point": pivot,
        "support1": f"2 * {pivot} - {high}",
        "resistance1": f"2 * {pivot} - {low}",
        "support2": f"{pivot} - ({high} - {low})",
        "resistance2": f"{pivot} + ({high} - {low})",
    }


def retracement_levels(
    high: str = "highest_high", low: str = "lowest_low"
) -> dict[str, str]:
    """Build SQL for the Fibonacci retracements of a price range."""
    return {
        name: f"{high} - {ratio} * ({high} - {low})"
        for name, ratio in RETRACEMENTS.items()
    }


def cluster_end_indices(prices: str, tolerance: float = CLUSTER_TOLERANCE) -> str:
    """Build SQL for the 1-based cluster end indices of a short sorted array of positive prices.

    A cluster ends where the relative gap to the next price is at least ``tolerance``.
    """
    same_cluster = f"(get({prices}, i + 1) - price) / price < {tolerance}"
    return f"array_compact(transform({prices}, (price, i) -> if({same_cluster}, NULL, i + 1)))"


def ranked_clusters(
    prices: str, ends: str, tolerance: float = CLUSTER_TOLERANCE
) -> str:
    """Build SQL that ranks the clusters from ``cluster_end_indices`` by descending touch count.

    Each cluster has a mean price (``level``), a size (``members``) and a count of prices from any
    cluster within ``tolerance`` of the level (``touches``). The sort is stable, so the lower level
    comes first on ties.
    """
    offset = f"coalesce(get({ends}, i - 1), 0)"
    groups = f"transform({ends}, (place, i) -> slice({prices}, {offset} + 1, place - {offset}))"
    means = f"""transform({groups}, members -> named_struct(
        'level', aggregate(members, 0D, (total, price) -> total + price) / size(members),
        'members', size(members)))"""
    nearby_prices = (
        f"filter({prices}, price -> {is_near('price', 'mean.level', tolerance)})"
    )
    clusters = f"""transform({means}, mean -> named_struct(
        'level', mean.level, 'members', mean.members, 'touches', size({nearby_prices})))"""
    return f"array_sort({clusters}, (one, other) -> other.touches - one.touches)"
