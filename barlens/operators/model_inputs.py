"""Resolve each model's expected inputs and align features to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, forall, lit, transform, when
from pyspark.sql.types import NumericType

from barlens.functions.formulas import derive
from barlens.functions.json_values import json_text, parse_json_strictly
from barlens.operators.skew import join_lookup

# Fallback features for a model with no feature list, and for one whose list is malformed.
DEFAULT_FEATURES = (
    "rsi",
    "macd",
    "macd_signal",
    "atr",
    "obv",
    "sma_20",
    "sma_50",
    "bb_width",
    "adx",
    "mom",
    "sentiment",
)
MINIMAL_FEATURES = ("rsi", "macd", "atr", "sma_20", "sma_50")


def feature_lists(registry: DataFrame) -> DataFrame:
    """Return each model's ordered ``features`` and the ``origin`` of that list."""
    parsed_names = transform(
        parse_json_strictly("features_json", "array<variant>"), json_text
    )
    from_file = col("from_file")
    candidates = {
        "model": col("feature_names"),
        "classifier": col("classifier_features"),
        "file": when(forall(from_file, lambda name: name.isNotNull()), from_file),
        "default": when(col("features_json").isNull(), lit(list(DEFAULT_FEATURES))),
        "minimal": lit(list(MINIMAL_FEATURES)),
    }
    origins = (
        when(features.isNotNull(), origin) for origin, features in candidates.items()
    )
    return registry.withColumn("from_file", parsed_names).select(
        "model_id",
        coalesce(*candidates.values()).alias("features"),
        coalesce(*origins).alias("origin"),
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode ``features`` into a 1-based ``feature_no`` and ``feature``."""
    exploded_df = df.selectExpr("*", "posexplode(features) AS (feature_no, feature)")
    return derive(exploded_df, {"feature_no": "feature_no + 1"}).drop("features")


def align_model_inputs(
    registry: DataFrame, scores: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return ``latest_df`` values per model and scored symbol, in the model's feature order.

    Feature names must match a numeric column exactly (case-sensitive); unmatched features are 0.
    """
    numeric_columns = [
        field.name
        for field in latest_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    map_entries = ", ".join(f"'{name}', double({name})" for name in numeric_columns)
    feature_maps = latest_df.selectExpr(
        "symbol", "bar_ts", f"map({map_entries}) AS inputs"
    )
    model_symbols = scores.select("model_id", "symbol").distinct()
    required_features = join_lookup(
        model_symbols, feature_lists(registry), "model_id", ["symbol"], how="inner"
    )
    joined_df = join_lookup(
        required_features, feature_maps, "symbol", ["model_id"], how="inner"
    )
    value_expr = "coalesce(try_element_at(inputs, feature), 0) AS input_value"
    exploded_df = explode_features(joined_df)
    return exploded_df.selectExpr(
        "model_id", "symbol", "feature_no", "feature", "bar_ts", value_expr
    )


def fill_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill null feature values with 0, and add any missing feature columns as 0."""
    fill_exprs = {
        name: f"coalesce({name}, 0)" for name in features if name in df.columns
    }
    return derive(df, dict.fromkeys(features, "0D") | fill_exprs)
