"""Helpers for defining columns with Spark SQL formulas.

Indicators and levels require hundreds of small formulas. As SQL strings they read like their
textbook definitions, can be compared and combined without a SparkSession, and need one JVM call
each rather than several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Maps each output column name to its SQL formula.
Formulas = Mapping[str, str]

# Relative differences below this are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def passthrough_formulas(columns: Iterable[str]) -> dict[str, str]:
    """Return formulas that select the given columns unchanged."""
    return {name: name for name in columns}


def to_select_exprs(formulas: Formulas) -> list[str]:
    """Convert formulas to aliased expressions for ``selectExpr``."""
    return [f"{formula} AS `{name}`" for name, formula in formulas.items()]


def derive(df: DataFrame, *layers: Formulas) -> DataFrame:
    """Add or replace columns. Each layer may reference columns from earlier layers."""
    for layer in filter(None, layers):
        df = df.withColumns({name: expr(formula) for name, formula in layer.items()})
    return df


def aggregate(df: DataFrame, keys: Sequence[str], formulas: Formulas) -> DataFrame:
    """Group by ``keys`` and evaluate aggregate formulas."""
    return df.groupBy(*keys).agg(*map(expr, to_select_exprs(formulas)))


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that defaults to 0 when undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def comparison_sign(value: str, base: str) -> str:
    """Build SQL that returns 1 if ``value`` exceeds ``base`` beyond ``FLOAT_TOLERANCE``.

    The result is -1 otherwise, including when either operand is null.
    """
    return f"if(({value}) - ({base}) > {FLOAT_TOLERANCE} * abs({base}), 1, -1)"


def is_near(value: str, level: str, tolerance: float) -> str:
    """Build SQL that checks whether ``value`` is within a relative ``tolerance`` of ``level``.

    The result is null if ``level`` is 0.
    """
    return f"abs(try_divide({value}, {level}) - 1) < {tolerance}"
