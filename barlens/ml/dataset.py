"""Build the labelled training set, its chronological train/test split and its validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from barlens.functions.formulas import aggregate
from barlens.functions.times import timestamp_literal
from barlens.operators import indicators
from barlens.operators.bars import BAR_KEY
from barlens.operators.features import forward_targets
from barlens.operators.model_inputs import DEFAULT_FEATURES
from barlens.operators.ranks import TimeOrder
from barlens.operators.sentiment import with_sentiment_as_of
from barlens.operators.studies import Study, compute_study
from barlens.sources.stored import Table

LABELS = ("target", "target_multiclass")
FOLDS = 5
# The most recent 1 / TEST_ONE_IN of the rows is held out as the test set.
TEST_ONE_IN = 5


def price_features() -> Study:
    """Return the default price-based features, none of which has look-ahead bias."""
    oscillators = (
        indicators.rsi() + indicators.macd() + indicators.momentum() + indicators.obv()
    )
    range_indicators = indicators.atr() + indicators.adx() + indicators.bollinger()
    study = oscillators + range_indicators + indicators.sma([20, 50])
    return study.only(
        *(name for name in DEFAULT_FEATURES if name in study.outputs)
    ).zero_filled()


def labelled_bars(
    bars: DataFrame, study: Study | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the bars with a known future return, along with their labels and study outputs."""
    df = compute_study(bars, (study or Study({})) + forward_targets(), keep)
    return df.filter("future_return IS NOT NULL").drop("future_return")


def find_training_cutoff(df: DataFrame) -> datetime:
    """Return the last training timestamp. Rows with equal timestamps stay in the same split."""
    order = TimeOrder(df)
    if not order.size:
        return datetime.min
    [(cutoff, _)] = order.keys_at([order.size - order.size // TEST_ONE_IN])
    return cutoff


def is_training_row(cutoff: datetime) -> Column:
    """Return a predicate matching rows at or before the training cutoff."""
    return col("bar_ts") <= timestamp_literal(cutoff)


def with_fold_blocks(train_df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Assign rows to ``n_folds + 1`` consecutive blocks, numbered from 0.

    Fold i is fitted on the blocks before block i and validated on block i. Validation blocks are
    equal in size, and block 0 takes the remainder. The result is empty if there are too few rows.
    """
    order = TimeOrder(train_df)
    block_size = order.size // (n_folds + 1)
    if not block_size:
        return train_df.withColumn("block", lit(0)).limit(0)
    boundaries = order.keys_at(
        [order.size - block_size * remaining for remaining in range(n_folds, 0, -1)]
    )
    sort_key = struct("bar_ts", "symbol")
    past_boundary_flags = (
        sort_key > struct(timestamp_literal(ts), lit(symbol))
        for ts, symbol in boundaries
    )
    return train_df.withColumn(
        "block", sum(flag.cast("int") for flag in past_boundary_flags)
    )


def split_fold(blocks: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation rows for a fold."""
    return blocks.filter(f"block < {fold}"), blocks.filter(f"block = {fold}")


def describe_folds(blocks: DataFrame) -> DataFrame:
    """Summarise each fold's row counts, positive label counts and time bounds."""
    block_aggs = {
        "size": "count(*)",
        "positives": "sum(target)",
        "first_ts": "min(bar_ts)",
        "last_ts": "max(bar_ts)",
    }
    # An unpartitioned window is safe here because there is only one row per block.
    preceding_blocks = (
        "OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    folds = aggregate(blocks, ["block"], block_aggs).selectExpr(
        "block AS fold",
        f"sum(size) {preceding_blocks} AS fit_rows",
        "size AS validation_rows",
        f"sum(positives) {preceding_blocks} AS fit_positives",
        "positives AS validation_positives",
        f"max(last_ts) {preceding_blocks} AS fit_end",
        "first_ts AS validation_start",
        "last_ts AS validation_end",
    )
    return folds.filter("fold > 0")


@dataclass(frozen=True)
class TrainingSet:
    """A stored labelled dataset with its ordered feature names and train/test cutoff."""

    rows: DataFrame
    features: tuple[str, ...]
    cut: datetime

    @classmethod
    def from_bars(cls, bars: DataFrame, sentiment: DataFrame, path: str) -> TrainingSet:
        """Compute the default features and labels, and write them to ``path``."""
        return cls.store(
            with_sentiment_as_of(labelled_bars(bars, price_features()), sentiment), path
        )

    @classmethod
    def store(
        cls, df: DataFrame, path: str, features: Sequence[str] = DEFAULT_FEATURES
    ) -> TrainingSet:
        """Write the rows, then a manifest. Storing the cutoff there avoids rewriting the rows."""
        spark = df.sparkSession
        stored_df = _rows_table(spark, path, features).replace(df)
        cutoff = find_training_cutoff(stored_df)
        manifest = {
            "features": lit(list(features)),
            "train_until": timestamp_literal(cutoff),
        }
        _manifest_table(spark, path).replace(
            spark.range(1, numPartitions=1).withColumns(manifest)
        )
        return cls(stored_df, tuple(features), cutoff)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainingSet:
        """Load a stored training set."""
        features, cutoff = _manifest_table(spark, path).read().first()
        return cls(_rows_table(spark, path, features).read(), tuple(features), cutoff)

    @property
    def train(self) -> DataFrame:
        """The rows at or before the cutoff."""
        return self.rows.filter(is_training_row(self.cut))

    @property
    def test(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.filter(~is_training_row(self.cut))

    def with_split(self) -> DataFrame:
        """Return all rows with a ``split`` column set to ``train`` or ``test``."""
        split = when(is_training_row(self.cut), "train").otherwise("test")
        return self.rows.select(*BAR_KEY, split.alias("split"), *self.features, *LABELS)


def _rows_table(spark: SparkSession, path: str, features: Sequence[str]) -> Table:
    columns = ["symbol string", "bar_ts timestamp_ntz"]
    columns += [f"{name} double" for name in features] + [
        f"{name} int" for name in LABELS
    ]
    return Table(spark, f"{path}/rows", ", ".join(columns))


def _manifest_table(spark: SparkSession, path: str) -> Table:
    schema = "features array<string>, train_until timestamp_ntz"
    return Table(spark, f"{path}/manifest", schema, file_format="json")
