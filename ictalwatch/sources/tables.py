"""Readers for tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ictalwatch.folders import Folder
from ictalwatch.settings import MONTAGE_CHANNELS


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns of a Parquet file or folder, dropping any undeclared partition columns.

    A manually maintained table can be a ``.csv`` file with a header. A mismatched header or malformed row is an error.
    """
    declared_schema = StructType.fromDDL(schema)
    if path.endswith(".csv"):
        return spark.read.csv(
            path, declared_schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
    return (
        spark.read.schema(declared_schema)
        .parquet(path)
        .select(declared_schema.fieldNames())
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, or a single file as one micro-batch."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def collect_montage_names(montage_df: DataFrame) -> list[str]:
    """Collect a montage's channel names in order. The count is validated because the names are sent to every task."""
    rows = montage_df.orderBy("channel_no").limit(MONTAGE_CHANNELS + 1).collect()
    if [row.channel_no for row in rows] != list(range(1, MONTAGE_CHANNELS + 1)):
        raise ValueError(f"a montage numbers its channels from 1 to {MONTAGE_CHANNELS}")
    return [row.channel for row in rows]
