"""Reference SQL for the named queries, in the DuckDB dialect, written for clarity rather than performance.

``<query>.sql`` defines the query of that name over views of the input tables. ``shared/`` holds definitions used by
several statements. A ``-- uses: a, b`` directive includes other files as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a SQL file and its transitive dependencies, keyed by name in topological order."""
    sql_text = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.*)$", sql_text, re.MULTILINE):
        for dependency in dependencies.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql_text}


def build_statement(name: str) -> str:
    """Build a self-contained statement for a query or shared definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_text})"
        for cte_name, sql_text in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
