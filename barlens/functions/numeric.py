"""Expressions for handling null, NaN and infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def is_finite(*col_names: str) -> Column:
    """Check whether all the given columns are finite. The result is never null."""
    condition = " AND ".join(f"abs({name}) < double('inf')" for name in col_names)
    return expr(f"({condition}) IS TRUE")


def finite_or_default(col_name: str, default: float | None = None) -> Column:
    """Return the column's value if it is finite, otherwise ``default``."""
    return when(is_finite(col_name), col(col_name)).otherwise(default)
