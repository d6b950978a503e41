"""Building blocks for row-wise Spark expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from named fields."""
    return struct(*(column.alias(name) for name, column in fields.items()))


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return size(F.filter(values, predicate))


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Appending in a fold would copy the array for every element. Doubling the stride on each pass
    needs only a logarithmic number of passes.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        shifted = transform(acc, lambda _, i: coalesce(get(acc, i - stride), lit(0)))
        return zip_with(acc, shifted, lambda x, y: combine(x, y))

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)
