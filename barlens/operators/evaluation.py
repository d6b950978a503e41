"""Model evaluation: classification metrics, the drift flag and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlens.functions.formulas import aggregate, derive, ratio_or_zero
from barlens.operators.segments import Segments
from barlens.operators.skew import HotKeys
from barlens.settings import DEFAULT_RULES, TradingRules

DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10

# The predicate for each cell of the confusion matrix.
CONFUSION_MATRIX_CELLS = {
    "tp": "prediction = 1 AND target = 1",
    "fp": "prediction = 1 AND target = 0",
    "fn": "prediction = 0 AND target = 1",
    "tn": "prediction = 0 AND target = 0",
}
RATE_METRICS = {
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*CONFUSION_MATRIX_CELLS, *RATE_METRICS, "model_drift")
METRICS_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in CONFUSION_MATRIX_CELLS else 'double'}"
    for name in METRICS
)


def valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores with 2 or 3 probabilities in [0, 1], extracting ``down_prob`` and ``up_prob``."""
    down_prob, second_prob, up_prob = (
        f"try_element_at(probs, {index})" for index in (1, 2, -1)
    )
    in_range = " AND ".join(
        f"{prob} >= 0 AND {prob} <= 1" for prob in (down_prob, second_prob, up_prob)
    )
    valid_df = scores.filter(f"array_size(probs) IN (2, 3) AND {in_range}")
    return derive(valid_df, {"down_prob": down_prob, "up_prob": up_prob}).drop("probs")


def with_prediction(df: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Add ``prediction``: 1 if ``up_prob`` is at least the threshold, else 0."""
    return derive(df, {"prediction": f"int(up_prob >= {threshold})"})


def settled_predictions(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return distinct valid scores with a known outcome, adding ``prediction`` and ``target``."""
    labelled_df = valid_scores(scores.filter("outcome IN (0, 1)")).selectExpr(
        "score_id",
        "model_id",
        "date(scored_at) AS score_day",
        "up_prob",
        "outcome AS target",
    )
    return with_prediction(labelled_df.distinct(), threshold)


def confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count true and false positives and negatives for each key."""
    return aggregate(
        predictions,
        keys,
        {
            name: f"count_if({predicate})"
            for name, predicate in CONFUSION_MATRIX_CELLS.items()
        },
    )


def with_metrics(counts: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Add accuracy, precision, recall and F1 (0 where undefined), and flag a low F1 as drift."""
    return derive(counts, RATE_METRICS, {"model_drift": f"double(f1 < {rules.min_f1})"})


def evaluate_models(
    scores: DataFrame,
    rules: TradingRules = DEFAULT_RULES,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``METRICS`` for every model that has scores with a known outcome."""
    return with_metrics(
        confusion_counts(settled_predictions(scores, threshold), "model_id"), rules
    )


def tune_thresholds(
    scores: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each model's F1-optimal ``threshold``, the resulting ``METRICS`` and ``default_f1``.

    Every distinct score is a candidate. Ties go to the default threshold, else to the highest.
    Confusion counts are running sums in descending score order; hot models are split into segments.
    """
    default_threshold = f"{DECISION_THRESHOLD}D"
    candidates = settled_predictions(scores).selectExpr(
        "model_id",
        f"stack(2, -up_prob, target, -{default_threshold}, NULL) AS (negated, target)",
    )
    outcome_aggs = {"tp": "count_if(target = 1)", "fp": "count_if(target = 0)"}
    candidate_counts = aggregate(candidates, ["model_id", "negated"], outcome_aggs)
    candidate_metrics = (
        Segments.ordered(
            candidate_counts, HotKeys.find(scores, "model_id"), ["negated"]
        )
        .with_totals({"ups": "sum(tp)", "downs": "sum(fp)"})
        .accumulate(list(outcome_aggs))
        .derive(
            {"threshold": "abs(negated)", "fn": "ups - tp", "tn": "downs - fp"},
            RATE_METRICS,
        )
    )
    selection_aggs = {
        "best": f"max(struct(f1, threshold = {default_threshold}, threshold, {', '.join(CONFUSION_MATRIX_CELLS)}))",
        "default_f1": f"max(if(threshold = {default_threshold}, f1, NULL))",
    }
    best_thresholds = aggregate(
        candidate_metrics.rows(), ["model_id"], selection_aggs
    ).selectExpr("*", "best.*")
    return with_metrics(best_thresholds, rules).select(
        "model_id",
        "threshold",
        *CONFUSION_MATRIX_CELLS,
        *RATE_METRICS,
        "default_f1",
        "model_drift",
    )


def calibration_curve(scores: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compare mean predicted probability with the observed up rate per model and ``bin``."""
    bin_index = f"least(int(up_prob * {bins}), {bins - 1})"
    bin_aggs = {
        "scores": "count(*)",
        "mean_prob": "avg(up_prob)",
        "up_rate": "avg(target)",
        "brier_score": "avg(pow(up_prob - target, 2))",
    }
    binned_df = derive(settled_predictions(scores), {"bin": bin_index})
    return aggregate(binned_df, ["model_id", "bin"], bin_aggs)
