"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ictalwatch import schemas
from ictalwatch.plans import sql
from ictalwatch.settings import STANDARD_MONTAGE

EPOCH = datetime(1970, 1, 1)
MIDNIGHT = datetime(2024, 3, 10)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def timestamp_at(seconds: float, start: datetime = MIDNIGHT) -> datetime:
    return start + timedelta(seconds=seconds)


def epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(seconds=1)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_rows(path: Path, rows, schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``montage``, which uses the standard one."""
    tables.setdefault("montage", list(enumerate(STANDARD_MONTAGE, 1)))
    for name, schema in schemas.TABLES.items():
        write_rows(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df)),
        key=lambda row: [(v is None, v) for v in row],
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    return _get_connection(data_dir).sql(query).to_arrow_table()


def run_named_query(data_dir: str, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result."""
    return run_sql(data_dir, sql.build_statement(name))


def assert_rows_equal(
    df: DataFrame, expected: pa.Table | list, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` matches an Arrow table or a list of tuples, ignoring row order.

    Doubles may differ by ``tolerance``; floats may also differ in their last bit.
    """
    actual = df.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types or any(
            map(pa.types.is_list, actual.schema.types)
        )
    else:
        columns = list(zip(*expected, strict=True)) or [()] * actual.num_columns
        arrays = [
            pa.array(column, dtype)
            for column, dtype in zip(columns, actual.schema.types, strict=True)
        ]
        expected = pa.table(arrays, actual.column_names)
    assert actual.num_rows == expected.num_rows

    sort_fields = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sort_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            rtol = max(tolerance, 2e-7) if field.type == pa.float32() else tolerance
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            for index, (left, right) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    left == right
                ), f"{field.name} differs in {actual.slice(index, 1).to_pylist()}"[
                    :2000
                ]
