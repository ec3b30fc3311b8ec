"""Sample corpus fixtures for testing the operators' queries."""

from __future__ import annotations

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_db(corpus_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    return connection
