"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barlens.plans import (
    features,
    indicators,
    levels,
    models,
    monitoring,
    news,
    prices,
    streams,
    trading,
)

PLAN_MODULES = (
    prices,
    indicators,
    levels,
    news,
    features,
    models,
    trading,
    monitoring,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
