"""DuckDB reference queries that the tests use to verify the plans' results.

Each ``<name>.sql`` selects from the input tables and references other definitions by name. The
queries require the DuckDB session time zone to be UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def read_definition(name: str) -> str:
    """Read the SQL text of the named definition."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return the definition's transitive dependencies in topological order."""
    direct_deps = filter(
        is_defined, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", read_definition(name))
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies as CTEs."""
    cte_names = (*resolve_dependencies(name), name)
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{read_definition(cte_name)})"
        for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
