"""Quarantine tables for invalid input. Records are stored unchanged for inspection and replay."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ictalwatch import schemas
from ictalwatch.sinks.tables import DEFAULT_BUCKETS, Table, by_day, by_hash


def message_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the day-partitioned table of invalid broker records and rejection reasons. Empty batches write no files."""
    key_columns = (*schemas.RECORD_KEY, "broker_time")
    partitioning = by_day("broker_time", "broker_date")
    return Table(
        spark,
        path,
        schemas.QUARANTINED_MESSAGES,
        key_columns,
        partitioning,
        rebalance=False,
    )


def line_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for malformed signal CSV lines."""
    return Table(
        spark,
        path,
        schemas.QUARANTINED_LINES,
        ("file_path", "line_no"),
        by_hash("file_path", DEFAULT_BUCKETS),
    )
