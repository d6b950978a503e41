"""Evaluate any combination of per-bar studies in one ordered pass over the bars.

Windows and running totals are plain Spark SQL. Exponential smoothing is the one step that a window
frame cannot express; it is a streaming Arrow scan over the partitions that the windows have sorted.
Each segment of a hot symbol is scanned independently, then merged with preceding segments' state.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import zip_longest
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from barlens.functions.formulas import (
    Formulas,
    derive,
    to_select_exprs,
    passthrough_formulas,
)
from barlens.kernels.decay import compute_decayed_sums, buffer_batches
from barlens.operators.bars import (
    BAR_KEY,
    find_hot_symbols,
    ordered_bars,
    prune_hot_symbol_history,
)
from barlens.operators.latest import latest_per_key
from barlens.operators.segments import POSITION_COLUMN, Segments, segment_window
from barlens.operators.skew import SEGMENT, HotKeys
from barlens.sources.tables import OHLCV
from barlens.sources.workspace import pin

BAR_NO = "bar_no"
BAR_WINDOW = segment_window("symbol", "bar_ts")

_RESTART = "_restart"


def lag_expr(expr: str, offset: int = 1) -> str:
    """Build SQL for the value of ``expr`` ``offset`` bars back, or ahead if negative."""
    return f"lag({expr}, {offset}) OVER ({BAR_WINDOW})"


def rolling_expr(agg_expr: str, period: int) -> str:
    """Build a rolling aggregate over the current bar and the preceding ``period - 1`` bars."""
    return f"{agg_expr} OVER ({BAR_WINDOW} ROWS {period - 1} PRECEDING)"


def mask_warmup(first_valid_bar: int, expr: str) -> str:
    """Wrap ``expr`` so it is null during the warm-up period before ``first_valid_bar``."""
    return f"if({BAR_NO} >= {first_valid_bar}, {expr}, NULL)"


def last_bar_no_where(condition: str) -> str:
    """Build a mark that, once forward-filled, holds the number of the latest matching bar."""
    return f"if({condition}, {BAR_NO}, NULL)"


@dataclass(frozen=True)
class Smoothing:
    """The recurrence ``y = decay * previous y + term``, from zero and undecayed up to ``seed_bar``.

    If ``clock`` is a mark, the value is that of the last marked bar, and terms of other bars must
    be 0. Values that share a clock keep their true ratio, but cannot decay to zero during a halt.
    """

    term: str
    decay: float
    seed_bar: int
    clock: str = BAR_NO

    @classmethod
    def average(cls, expr: str, period: int, alpha: float, seed_bar: int) -> Smoothing:
        """Build an EMA with factor ``alpha``, seeded with a ``period``-bar mean at ``seed_bar``."""
        weight_expr = f"""CASE WHEN {BAR_NO} > {seed_bar} THEN {alpha}D
                         WHEN {BAR_NO} > {seed_bar - period} THEN 1 / {period} END"""
        return cls(f"({expr}) * {weight_expr}", 1 - alpha, seed_bar)

    def fading_since(self, earlier_row: str) -> str:
        """Build SQL for the decay factor from an earlier row, given as a struct, to this one."""
        clocks = (self.clock, f"{earlier_row}.{self.clock}")
        current_bar, earlier_bar = (
            f"greatest({clock}, {self.seed_bar})" for clock in clocks
        )
        return f"pow({self.decay}D, {current_bar} - {earlier_bar})"


@dataclass(frozen=True)
class Study:
    """Columns to compute for every bar. Combining studies with ``+`` deduplicates helper columns.

    Windows, totals, marks, smoothings and outputs are evaluated in this order. Every formula may
    use the bar's columns, its number ``BAR_NO`` within the symbol, and any column computed earlier.

    Attributes:
        outputs: The output columns, as row-wise formulas.
        windows: Layers of helper columns, built with ``lag_expr`` and ``rolling_expr``.
        totals: Terms to sum cumulatively over the symbol's full history. Nulls count as 0.
        marks: Values built with ``last_bar_no_where``, which are forward-filled.
        smoothings: Layers of recurrences over the symbol's full history.
        before: The windows' lookback, in bars.
        after: The windows' lookahead, in bars.
    """

    outputs: Formulas
    windows: Sequence[Formulas] = ()
    totals: Formulas = field(default_factory=dict)
    marks: Formulas = field(default_factory=dict)
    smoothings: Sequence[Mapping[str, Smoothing]] = ()
    before: int = 0
    after: int = 0

    def __add__(self, other: Study) -> Study:
        return Study(
            _merge_dicts(self.outputs, other.outputs),
            _merge_layers(self.windows, other.windows),
            _merge_dicts(self.totals, other.totals),
            _merge_dicts(self.marks, other.marks),
            _merge_layers(self.smoothings, other.smoothings),
            max(self.before, other.before),
            max(self.after, other.after),
        )

    def then(self, formulas: Formulas) -> Study:
        """Return a study with new outputs, in which ``$name`` refers to a current output."""
        substitutions = {name: f"({formula})" for name, formula in self.outputs.items()}
        outputs = {
            name: Template(formula).substitute(substitutions)
            for name, formula in formulas.items()
        }
        return replace(self, outputs=outputs)

    def only(self, *names: str) -> Study:
        """Return a copy of the study with only the given outputs."""
        return replace(self, outputs={name: self.outputs[name] for name in names})

    def zero_filled(self) -> Study:
        """Return a copy of the study with null outputs replaced by 0."""
        return self.then({name: f"coalesce(${name}, 0)" for name in self.outputs})

    @property
    def running_values(self) -> list[str]:
        """The helper columns that need a symbol's full history: totals, marks and smoothings."""
        return [
            name
            for layer in (self.totals, self.marks, *self.smoothings)
            for name in layer
        ]

    @property
    def names_used(self) -> set[str]:
        """All identifiers in the formulas, including the bar columns that they read."""
        terms = map(_smoothing_terms, self.smoothings)
        return _extract_identifiers(
            [self.outputs, self.totals, self.marks, *self.windows, *terms]
        )


# ``is_last`` flags each symbol's latest bar.
LAST_BAR = Study(
    {"is_last": "_next_ts IS NULL"}, [{"_next_ts": lag_expr("bar_ts", -1)}], after=1
)


def compute_study(
    bars_df: DataFrame,
    study: Study,
    keep: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the bar key, the ``keep`` columns and the study's outputs for every bar."""
    return evaluate_study(prepare_series(bars_df, study, keep, hot_keys), study, keep)


def compute_latest(
    bars_df: DataFrame, study: Study, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``compute_study`` result for each symbol's latest bar."""
    return (
        compute_study(bars_df, study + LAST_BAR, keep).filter("is_last").drop("is_last")
    )


def estimate_latest(
    bars_df: DataFrame, study: Study, lookback: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Approximate ``compute_latest`` when only the last ``lookback`` bars matter to the smoothings.

    Hot symbols are computed from twice as many recent bars. A symbol that is flat for the later
    half of them still depends on older bars, so it is recomputed from its full history.
    """
    if study.totals:
        raise ValueError("totals depend on the whole history")
    hot_keys = find_hot_symbols(bars_df, lookback)
    if not hot_keys.segments:
        return compute_latest(bars_df, study, keep)
    is_active = " AND ".join(
        ["true", *(f"{mark} > {lookback}" for mark in study.marks)]
    )
    study_with_halt_flag = study + Study({"_halted": f"({is_active}) IS NOT TRUE"})
    latest_df = pin(
        compute_latest(
            prune_hot_symbol_history(bars_df, hot_keys, 2 * lookback),
            study_with_halt_flag,
            keep,
        )
    )
    halted_symbols = [
        row.symbol
        for row in latest_df.filter(hot_keys.is_hot() & col("_halted")).collect()
    ]
    is_halted = col("symbol").isin(halted_symbols)
    estimates_df = latest_df.filter(~is_halted).drop("_halted")
    return (
        estimates_df.union(compute_latest(bars_df.filter(is_halted), study, keep))
        if halted_symbols
        else estimates_df
    )


def compute_latest_split(
    bars_df: DataFrame, recent_df: DataFrame, study: Study
) -> DataFrame:
    """Run ``compute_latest`` for a window-heavy study, evaluating windows on ``recent_df`` only.

    ``recent_df`` must be the result of ``recent_bars`` for more than ``study.before`` bars.
    """
    helper_cols = [*OHLCV, *(name for layer in study.windows for name in layer)]
    window_study = Study(
        passthrough_formulas(helper_cols),
        study.windows,
        before=study.before,
        after=study.after,
    )
    running_study = replace(
        study, outputs=passthrough_formulas([BAR_NO, *study.running_values])
    )
    latest_df = compute_latest(recent_df, window_study).join(
        compute_latest(bars_df, running_study), list(BAR_KEY)
    )
    return latest_df.selectExpr(*BAR_KEY, *OHLCV, *to_select_exprs(study.outputs))


def prepare_series(
    bars_df: DataFrame,
    study: Study,
    keep: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> Segments:
    """Return time-ordered segments with the columns, lookback and lookahead the study needs."""
    hot_keys = hot_keys or find_hot_symbols(bars_df, study.before + study.after)
    return ordered_bars(
        bars_df, hot_keys, {*study.names_used, *keep}, study.before, study.after
    )


def evaluate_study(
    series: Segments,
    study: Study,
    keep: Sequence[str] = (),
    bar_no_expr: str = POSITION_COLUMN,
) -> DataFrame:
    """Evaluate a study on the result of ``prepare_series``, numbering bars by ``bar_no_expr``."""
    series = series.with_windows({BAR_NO: bar_no_expr}, *study.windows)
    terms = {name: _coalesce_zero(term) for name, term in study.totals.items()}
    # Derive marks first if they don't depend on a total, so both share one window and its buffer.
    early_marks, deferred_marks = (
        ({}, study.marks)
        if _extract_identifiers([study.marks]) & {*terms}
        else (study.marks, {})
    )
    series = series.derive(terms, early_marks)
    if terms:
        series = series.accumulate(terms)
    if study.marks:
        series = series.derive(deferred_marks).fill_forward(*study.marks)
    if study.smoothings:
        series = _apply_smoothings(series, study, keep)
    return series.rows().selectExpr(*BAR_KEY, *keep, *to_select_exprs(study.outputs))


def _apply_smoothings(series: Segments, study: Study, keep: Sequence[str]) -> Segments:
    """Scan sorted rows once for each layer of smoothings."""
    is_segment_start = (
        f"{POSITION_COLUMN} = {SEGMENT} * {series.hot_keys.segment_rows} + 1"
    )
    series = series.without_borrowed().derive({_RESTART: is_segment_start}).in_order()
    for layer_index, layer in enumerate(study.smoothings):
        if layer_index:
            series = replace(series, hot=series.in_order().hot)
        # Catalyst cannot prune columns that pass through Python, so drop unused ones here.
        required_cols = _extract_identifiers(
            [study.outputs, *map(_smoothing_terms, study.smoothings[layer_index + 1 :])]
        )
        required_cols |= {
            *BAR_KEY,
            *keep,
            *layer,
            *study.marks,
            BAR_NO,
            SEGMENT,
            _RESTART,
        }
        series = series.derive(_smoothing_terms(layer)).map(
            partial(_scan_decaying_sums, layer=layer, columns=required_cols)
        )
        if series.hot is not None:
            series = replace(series, hot=_with_carried_state(pin(series.hot), layer))
    return series


def _scan_decaying_sums(
    rows: DataFrame, layer: Mapping[str, Smoothing], columns: Collection[str]
) -> DataFrame:
    rows = rows.selectExpr(*(name for name in rows.columns if name in columns))
    decay_params = {
        name: (smoothing.decay, smoothing.clock, smoothing.seed_bar)
        for name, smoothing in layer.items()
    }
    return rows.mapInArrow(
        lambda batches: compute_decayed_sums(
            buffer_batches(batches), decay_params, _RESTART
        ),
        rows.schema,
    )


def _with_carried_state(
    scanned_df: DataFrame, layer: Mapping[str, Smoothing]
) -> DataFrame:
    """Add the decayed state of all preceding segments to segments that were scanned from zero.

    Running the same scan over each segment's last row gives its true final state.
    """
    segment_keys = ["symbol", SEGMENT]
    last_rows_df = derive(
        latest_per_key(scanned_df, segment_keys, ["bar_ts"]),
        {_RESTART: f"{SEGMENT} = 0"},
    )
    states_df = _scan_decaying_sums(
        last_rows_df.repartition("symbol").sortWithinPartitions(*segment_keys),
        layer,
        last_rows_df.columns,
    )
    carry_df = states_df.selectExpr(
        "symbol", f"{SEGMENT} + 1 AS {SEGMENT}", "struct(*) AS _state"
    )
    merge_exprs = {
        name: f"{name} + coalesce(_state.{name} * {smoothing.fading_since('_state')}, 0)"
        for name, smoothing in layer.items()
    }
    return derive(
        scanned_df.join(broadcast(carry_df), segment_keys, "left"), merge_exprs
    ).drop("_state")


def _smoothing_terms(layer: Mapping[str, Smoothing]) -> dict[str, str]:
    return {name: _coalesce_zero(smoothing.term) for name, smoothing in layer.items()}


def _coalesce_zero(expr: str) -> str:
    return f"coalesce({expr}, 0D)"


def _extract_identifiers(layers: Iterable[Formulas]) -> set[str]:
    return set(
        re.findall(
            r"\w+", " ".join(formula for layer in layers for formula in layer.values())
        )
    )


def _merge_dicts(left: Mapping, right: Mapping) -> dict:
    if conflicts := [
        name for name in left if right.get(name, left[name]) != left[name]
    ]:
        raise ValueError(
            f"the studies define these differently: {', '.join(conflicts)}"
        )
    return {**left, **right}


def _merge_layers(
    left_layers: Iterable[Mapping], right_layers: Iterable[Mapping]
) -> list[dict]:
    return [
        _merge_dicts(left, right)
        for left, right in zip_longest(left_layers, right_layers, fillvalue={})
    ]
