"""Compute composite price levels from a stream of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, struct

from barlens.functions.formulas import aggregate, derive
from barlens.operators import levels, swings, volume_profile
from barlens.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    VERSION_COLUMN,
    recent_bars,
    valid_bars,
)
from barlens.operators.latest import latest_per_key
from barlens.operators.skew import join_lookup
from barlens.sources.layout import PartitionLayout
from barlens.sources.stored import REVISION, KeyedTable, time_range_filter
from barlens.sources.tables import BAR_SCHEMA
from barlens.sources.workspace import pin

_VERSIONED_BAR_COLUMNS = (*BAR_COLUMNS, VERSION_COLUMN)
_RANGE_COLUMNS = ("lowest", "highest", "base", "width")
_PROFILE_COLUMNS = ("symbol", *_RANGE_COLUMNS, "counts", "volumes")


class LiveLevels:
    """Incrementally maintains each symbol's composite levels from bounded state.

    The state holds the symbol's latest bars and its volume profile. Each batch adds its bars to the
    profile and retracts the bars they correct. A symbol's full history is read only when its close
    price range changes, because that shifts the band boundaries.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        bar_schema = f"{BAR_SCHEMA}, {VERSION_COLUMN} bigint"
        key_cols = ["bar_ts", "symbol"]
        self.bars = KeyedTable(
            spark,
            f"{store}/level_bars",
            bar_schema,
            layout=PartitionLayout(*key_cols),
            keys=key_cols,
            newest=[VERSION_COLUMN],
        )
        self.state = KeyedTable(
            spark,
            f"{store}/live_levels",
            f"""{levels.LEVEL_SCHEMA}, lowest double, highest double, base double, width double,
                counts array<bigint>, volumes array<double>, last_bars array<struct<{bar_schema}>>,
                batch_id bigint""",
            keys=["symbol"],
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = pin(
            latest_per_key(
                valid_bars(batch_df).select(*_VERSIONED_BAR_COLUMNS),
                BAR_KEY,
                [VERSION_COLUMN],
            )
        )
        if not self.state.exists():
            self._store(
                new_df, volume_profile.profiles(new_df.drop(VERSION_COLUMN)), batch_id
            )
        # Profile updates are not idempotent, so skip them when a batch is replayed.
        elif self.state.revisions().filter(f"batch_id = {batch_id}").isEmpty():
            symbols_df = new_df.select("symbol").distinct()
            state_df = pin(
                self.state.read(lambda df: df.join(symbols_df, "symbol", "left_semi"))
            )
            profiles_df = self._updated_profiles(
                new_df, symbols_df, state_df.select(*_PROFILE_COLUMNS)
            )
            self._store(
                new_df.unionByName(state_df.select(inline("last_bars"))),
                profiles_df,
                batch_id,
            )
        self.bars.upsert(new_df)

    def levels(self) -> DataFrame:
        """Return the current levels for each symbol."""
        return self.state.read().select(*levels.LEVEL_COLUMNS)

    def _store(self, bars_df: DataFrame, profiles_df: DataFrame, batch_id: int) -> None:
        """Upsert the state of the affected symbols. ``bars_df`` must include their latest bars."""
        bar_structs_df = bars_df.withColumn("bar", struct(*_VERSIONED_BAR_COLUMNS))
        recent_df = recent_bars(bar_structs_df, swings.PRICE_ACTION_BARS)
        price_action_df = swings.summarise_recent_bars(
            recent_df, last_bars="collect_list(bar)"
        )
        state_df = levels.blend(price_action_df.join(profiles_df, "symbol"))
        self.state.upsert(state_df.withColumn("batch_id", lit(batch_id)))

    def _updated_profiles(
        self, new_df: DataFrame, symbols_df: DataFrame, profiles_df: DataFrame
    ) -> DataFrame:
        pruned_df = self.bars.around(new_df).revisions().drop(REVISION)
        updated_df = pin(
            _apply_profile_changes(profiles_df, _build_changelog(new_df, pruned_df))
        )
        rebuild_symbols_df = symbols_df.join(updated_df, "symbol", "left_anti")
        history_df = self.bars.of_keys(rebuild_symbols_df).revisions().drop(REVISION)
        bars_df = pin(
            join_lookup(
                history_df.unionByName(new_df),
                rebuild_symbols_df,
                "symbol",
                ["bar_ts"],
                how="inner",
            )
        )
        return updated_df.unionByName(volume_profile.profiles(bars_df))


def _build_changelog(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return new and corrected bars with ``sign`` 1, and the bars they supersede with -1."""
    matched_df = history_df.filter(time_range_filter(new_df, "bar_ts")).join(
        new_df, list(BAR_KEY), "left_semi"
    )
    old_df = latest_per_key(matched_df, BAR_KEY, [VERSION_COLUMN]).selectExpr(
        *BAR_KEY, "struct(*) AS old"
    )
    changes_expr = (
        "stack(2, close, volume, 1, old.close, old.volume, -1) AS (close, volume, sign)"
    )
    return (
        new_df.join(old_df, list(BAR_KEY), "left")
        .filter(f"old IS NULL OR {VERSION_COLUMN} > old.{VERSION_COLUMN}")
        .selectExpr(*BAR_KEY, changes_expr)
        .filter("close IS NOT NULL")
    )


def _apply_profile_changes(profiles_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply a changelog to stored profiles, omitting symbols whose price range may change."""
    joined_df = join_lookup(
        changes_df,
        profiles_df.select("symbol", *_RANGE_COLUMNS),
        "symbol",
        ["bar_ts"],
        "inner",
    )
    affects_range = (
        "if(sign > 0, close < lowest OR close > highest, close IN (lowest, highest))"
    )
    agg_exprs = {
        "moved": f"bool_or({affects_range})",
        "more_counts": volume_profile.sum_by_band("sign"),
        "more_volumes": volume_profile.sum_by_band("sign * volume"),
    }
    deltas_df = aggregate(
        derive(joined_df, {"band": volume_profile.BAND_OF_CLOSE}), ["symbol"], agg_exprs
    )
    total_exprs = {
        name: f"coalesce(zip_with({name}, more_{name}, (held, more) -> held + more), {name})"
        for name in ("counts", "volumes")
    }
    zero_empty_bands = {
        "volumes": "zip_with(counts, volumes, (n, total) -> if(n > 0, total, 0))"
    }
    same_range_df = profiles_df.join(deltas_df, "symbol", "left").filter(
        "moved IS NOT TRUE"
    )
    return derive(same_range_df, total_exprs, zero_empty_bands).select(
        *_PROFILE_COLUMNS
    )
