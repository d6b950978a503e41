"""Model features and labels, and the wide tables that combine them.

The wide tables fill missing values with 0, and derived features are computed from those zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_element_at

from barlens.functions.formulas import (
    derive,
    to_select_exprs,
    ratio_or_zero,
    passthrough_formulas,
)
from barlens.functions.price_levels import RETRACEMENTS, pivot_levels
from barlens.functions.times import truncate_to_week
from barlens.operators import indicators, swings, volume_profile
from barlens.operators.bars import BAR_KEY, find_hot_symbols, recent_bars, salted_bars
from barlens.operators.levels import COMPOSITES, all_levels, blend, series_levels
from barlens.operators.pivots import WEEKLY_LEVELS, latest_weekly_pivots
from barlens.operators.sentiment import with_sentiment_as_of
from barlens.operators.studies import (
    Study,
    compute_latest_split,
    lag_expr,
    evaluate_study,
    prepare_series,
)
from barlens.sources.tables import OHLCV
from barlens.sources.workspace import pin

# Added to denominators to avoid division by zero.
EPSILON = 1e-6
LABEL_HORIZON = 5
LABEL_THRESHOLD = 0.005
TRADING_DAYS = 5

SYMBOL_LEVELS = (*swings.SWING_LEVELS, *volume_profile.VOLUME_LEVELS, *COMPOSITES)

# The bar's weekday (Monday is 0) and hour, and a one-hot flag for each trading weekday.
CALENDAR_FEATURES = {
    "day_of_week": "weekday(date(bar_ts))",
    "hour_of_day": "hour(bar_ts)",
    **{
        f"day_{day}": f"int(weekday(date(bar_ts)) = {day})"
        for day in range(TRADING_DAYS)
    },
}

# The close's relative position between the composite levels, and its distance from each.
LEVEL_POSITIONS = {
    "sr_position": ratio_or_zero(
        "close - composite_support",
        f"(composite_resistance - composite_support) + {EPSILON}",
    ),
    "dist_to_support": ratio_or_zero("close - composite_support", "close"),
    "dist_to_resistance": ratio_or_zero("composite_resistance - close", "close"),
}


def interaction_features() -> Study:
    """Build products of indicators, and momentum normalised by the average true range."""
    oscillators = indicators.rsi() + indicators.momentum() + indicators.obv()
    interactions = {
        "rsi_mom": "$rsi * $mom",
        "obv_rsi": "$obv * $rsi",
        "bb_width_atr": "$bb_width * $atr",
        "norm_momentum": f"$mom / ($atr + {EPSILON})",
    }
    return (
        (oscillators + indicators.bollinger() + indicators.atr())
        .zero_filled()
        .then(interactions)
    )


def trend_distances() -> Study:
    """Build the close's relative distance from three SMAs, plus the 50-bar one weighted by ADX."""
    periods = (20, 50, 200)
    outputs = {
        f"close_sma{n}_dist": ratio_or_zero(f"close - $sma_{n}", "close")
        for n in periods
    }
    outputs["trend_confirm"] = f"$adx * {outputs['close_sma50_dist']}"
    return (indicators.sma(periods) + indicators.adx()).zero_filled().then(outputs)


def forward_targets(
    horizon: int = LABEL_HORIZON, threshold: float = LABEL_THRESHOLD
) -> Study:
    """Build the forward return with binary (1 up) and multiclass (0 down, 1 flat, 2 up) labels."""
    return_col = f"_return_over_{horizon}"
    is_up = f"{return_col} > {threshold}"
    is_down = f"{return_col} < {-threshold}"
    outputs = {
        "future_return": return_col,
        "target": f"if({is_up}, 1, 0)",
        "target_multiclass": f"CASE WHEN {is_up} THEN 2 WHEN {is_down} THEN 0 ELSE 1 END",
    }
    return_layer = {return_col: f"try_divide({lag_expr('close', -horizon)}, close) - 1"}
    return Study(outputs, [return_layer], after=horizon)


def level_positions(bars: DataFrame) -> DataFrame:
    """Compute each close's position relative to its symbol's current composite levels."""
    hot_keys = find_hot_symbols(bars)
    composites = ["composite_support", "composite_resistance"]
    levels = all_levels(bars, hot_keys).select("symbol", *composites).fillna(0.0)
    joined_df = salted_bars(bars, hot_keys, ["close"]).attach(levels).rows()
    return joined_df.selectExpr(
        *BAR_KEY, *composites, *to_select_exprs(LEVEL_POSITIONS)
    )


def indicator_table(bars: DataFrame) -> DataFrame:
    """Return every bar with all indicators and levels.

    Weekly, swing, volume and composite levels are those known today, so older bars have look-ahead
    bias. ``barlens.ml.dataset`` selects the columns that are safe to train on.
    """
    return _build_wide_table(bars, _per_bar_study())


def feature_table(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Extend ``indicator_table`` with derived features, labels, and sentiment as of each bar."""
    return _with_context_features(
        _build_wide_table(bars, _per_bar_study() + _derived_features_study()), sentiment
    )


def latest_features(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Return each symbol's latest row of ``feature_table``, without computing the other rows."""
    study = _per_bar_study() + _derived_features_study()
    hot_keys = find_hot_symbols(bars)
    recent_df = pin(
        recent_bars(bars, max(study.before + 1, swings.PRICE_ACTION_BARS), hot_keys)
    )
    price_action = swings.summarise_recent_bars(
        recent_df.filter(f"recency <= {swings.PRICE_ACTION_BARS}")
    )
    levels = blend(price_action.join(volume_profile.profiles(bars, hot_keys), "symbol"))
    features_df = (
        compute_latest_split(bars, recent_df, study)
        .join(latest_weekly_pivots(bars), "symbol")
        .join(levels.selectExpr("symbol", *SYMBOL_LEVELS), "symbol")
    )
    return _with_context_features(
        features_df.fillna(0.0, [*WEEKLY_LEVELS, *SYMBOL_LEVELS]), sentiment
    )


def _build_wide_table(bars: DataFrame, study: Study) -> DataFrame:
    """Join levels while rows are narrow, keeping sort order for windows, then run the study."""
    ordered_series = prepare_series(bars.filter("symbol IS NOT NULL"), study, OHLCV)
    levels = series_levels(ordered_series).selectExpr(
        "symbol", "by_week", *SYMBOL_LEVELS
    )
    week_levels = try_element_at("by_week", truncate_to_week("bar_ts"))
    weekly_columns = {name: week_levels[name] for name in WEEKLY_LEVELS}
    series = ordered_series.attach(levels, keep_order=True)
    series = series.map(lambda df: df.withColumns(weekly_columns).drop("by_week"))
    levels_study = Study(passthrough_formulas([*WEEKLY_LEVELS, *SYMBOL_LEVELS]))
    return _break_codegen_fusion(
        evaluate_study(series, study + levels_study.zero_filled(), keep=OHLCV)
    )


def _break_codegen_fusion(df: DataFrame) -> DataFrame:
    """Exclude the final projection from whole-stage code generation, leaving the data unchanged.

    Whole-stage codegen would put all formulas into one method, too long for the JVM to compile. A
    projection with a lambda is split into short methods instead, regardless of session settings.
    """
    return derive(df, {"bar_ts": "transform(array(bar_ts), moment -> moment)[0]"})


def _per_bar_study() -> Study:
    retracements = swings.retracements().only(*RETRACEMENTS)
    levels = Study(pivot_levels()) + swings.swing_points() + retracements
    return (indicators.all_indicators() + levels).zero_filled()


def _derived_features_study() -> Study:
    volume_and_targets = (indicators.volume_trend() + forward_targets()).zero_filled()
    return (
        interaction_features()
        + trend_distances()
        + volume_and_targets
        + Study(CALENDAR_FEATURES)
    )


def _with_context_features(df: DataFrame, sentiment: DataFrame) -> DataFrame:
    return with_sentiment_as_of(derive(df, LEVEL_POSITIONS), sentiment).drop(
        "computed_at"
    )
