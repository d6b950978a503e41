"""Exact ranks and approximate quantiles over a table's global time order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from barlens.functions.times import to_calendar_date
from barlens.operators.bars import BAR_KEY, distinct_bar_keys
from barlens.operators.segments import POSITION_COLUMN, Segments
from barlens.operators.skew import HotKeys

# The rank error of an approximate percentile is at most the row count divided by this.
PERCENTILE_ACCURACY = 10_000


class TimeOrder:
    """Rank lookup over rows ordered by ``bar_ts``, then ``symbol``, without a global sort.

    Daily row counts identify the day containing each rank; only those days' rows are numbered.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._keys = rows.select(*BAR_KEY, to_calendar_date("bar_ts").alias("day"))
        self._day_counts = sorted(self._keys.groupBy("day").count().collect())
        self.size = sum(count for _, count in self._day_counts)

    def keys_at(self, ranks: Sequence[int]) -> list[tuple[datetime, str]]:
        """Return the timestamp and symbol of the rows at the given 1-based ranks."""
        locations = [self._locate(rank) for rank in ranks]
        days, positions = zip(*locations)
        keys_df = self._keys.filter(col("day").isin(*days))
        numbered_df = Segments.ordered(
            keys_df, HotKeys.find(keys_df, "day"), ["bar_ts", "symbol"]
        ).rows()
        keys_by_location = {
            (row["day"], row[POSITION_COLUMN]): (row["bar_ts"], row["symbol"])
            for row in numbered_df.filter(
                col(POSITION_COLUMN).isin(*positions)
            ).collect()
        }
        return [keys_by_location[location] for location in locations]

    def _locate(self, rank: int) -> tuple[date, int]:
        position = rank
        for day, count in self._day_counts:
            if 1 <= position <= count:
                return day, position
            position -= count
        raise IndexError(f"rank {rank} is not between 1 and {self.size}")


def approximate_time_quantiles(bars: DataFrame, num_cuts: int) -> DataFrame:
    """Return timestamps that split all bars into ``num_cuts + 1`` periods of nearly equal size."""
    quantiles = [cut / (num_cuts + 1) for cut in range(1, num_cuts + 1)]
    return (
        distinct_bar_keys(bars)
        .agg(
            F.count("*").alias("total_bars"),
            percentile_approx("bar_ts", quantiles, PERCENTILE_ACCURACY).alias("cuts"),
        )
        .selectExpr("total_bars", "posexplode(cuts) AS (index, cut_ts)")
        .selectExpr("index + 1 AS fold", "total_bars", "cut_ts")
    )
