"""Compute daily model metrics and current signals from a stream of model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.operators import evaluation, signals
from barlens.operators.skew import broadcast_if_small
from barlens.settings import DEFAULT_RULES, TradingRules
from barlens.sources.layout import PartitionLayout
from barlens.sources.stored import KeyedTable
from barlens.sources.workspace import pin


class ModelDrift:
    """Maintains daily metrics per model. A late-arriving outcome updates the day of its score."""

    def __init__(
        self, spark: SparkSession, store: str, rules: TradingRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.outcomes = KeyedTable(
            spark,
            f"{store}/outcomes",
            "model_id bigint, score_day date, score_id bigint, prediction int, target int",
            layout=PartitionLayout("score_day", "model_id"),
            keys=["score_day", "model_id", "score_id"],
        )
        self.daily = KeyedTable(
            spark,
            f"{store}/daily_metrics",
            f"model_id bigint, score_day date, {evaluation.METRICS_SCHEMA}",
            keys=["score_day", "model_id"],
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        group_cols = self.daily.keys
        outcomes_df = self.outcomes.upsert_and_regroup(
            evaluation.settled_predictions(batch_df), group_cols
        )
        counts_df = evaluation.confusion_counts(outcomes_df, *group_cols)
        self.daily.upsert(evaluation.with_metrics(counts_df, self.rules))


class LiveSignals:
    """Maintains each account's current signals, with market conditions fixed for the run.

    Each batch recomputes all signals for the models it contains, as their drift may have changed.
    """

    def __init__(
        self,
        store: str,
        accounts_df: DataFrame,
        market_state_df: DataFrame,
        sentiment: float,
        rules: TradingRules = DEFAULT_RULES,
    ) -> None:
        spark = accounts_df.sparkSession
        self.accounts, self.rules = accounts_df, rules
        self.state = pin(market_state_df)
        self.sentiment = sentiment
        self.drift = ModelDrift(spark, f"{store}/signal_drift", rules)
        self.scores = KeyedTable(
            spark,
            f"{store}/latest_scores",
            """model_id bigint, symbol string, scored_at timestamp_ntz, score_id bigint,
                down_prob double, up_prob double""",
            keys=["model_id", "symbol"],
            newest=["scored_at", "score_id"],
        )
        self.signals = KeyedTable(
            spark,
            f"{store}/live_signals",
            signals.SIGNAL_SCHEMA,
            keys=["account_id", "symbol"],
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.drift(batch_df, batch_id)
        written_df = self.scores.upsert(signals.latest_scores(batch_df))
        models_df = broadcast_if_small(pin(written_df.select("model_id").distinct()))

        def filter_to_batch_models(df: DataFrame) -> DataFrame:
            return df.join(models_df, "model_id", "left_semi")

        agg_exprs = (
            F.sum(cell).alias(cell) for cell in evaluation.CONFUSION_MATRIX_CELLS
        )
        counts_df = (
            self.drift.daily.read(filter_to_batch_models)
            .groupBy("model_id")
            .agg(*agg_exprs)
        )
        signals_df = signals.account_signals(
            self.accounts,
            self.scores.read(filter_to_batch_models),
            evaluation.with_metrics(counts_df, self.rules),
            self.state,
            self.sentiment,
            self.rules,
        )
        self.signals.upsert(signals_df)
