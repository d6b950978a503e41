"""Detect feature drift without waiting for ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlens.functions.formulas import aggregate, derive
from barlens.ml.dataset import TrainingSet
from barlens.ml.scaling import Scaling
from barlens.settings import DEFAULT_RULES, TradingRules

# Bins are half a training standard deviation wide. Values beyond two standard deviations are
# clipped into the outermost bins.
_BIN_EXPR = "least(greatest(rint(2 * value), -4), 4)"
# Additive smoothing for each bin's train and test counts, so that neither proportion is 0.
_SMOOTHING = 0.5


def compute_feature_psi(
    training_set: TrainingSet, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each feature's train-to-test population stability index (PSI) as ``shift``."""
    scaling = Scaling.fit(training_set.train, training_set.features)
    scaled_df = derive(training_set.with_split(), scaling.formulas())
    unpivoted_df = scaled_df.unpivot(
        "split", list(training_set.features), "feature", "value"
    )
    counts = {
        split: f"count_if(split = '{split}') + {_SMOOTHING}D"
        for split in ("train", "test")
    }
    proportions = {
        split: f"{split} / sum({split}) OVER (PARTITION BY feature)" for split in counts
    }
    bins = derive(
        aggregate(derive(unpivoted_df, {"bin": _BIN_EXPR}), ["feature", "bin"], counts),
        proportions,
    )
    psi_df = aggregate(
        bins, ["feature"], {"shift": "sum((test - train) * ln(test / train))"}
    )
    return derive(psi_df, {"drifted": f"shift > {rules.max_feature_shift}"})
