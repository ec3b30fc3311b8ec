"""DuckDB SQL reference implementations of selected corpus queries, written for clarity rather than speed."""

from __future__ import annotations

from pathlib import Path


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, which runs against views of the corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
