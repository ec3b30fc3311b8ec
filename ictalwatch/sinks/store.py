"""Analysis store that persists scores for dashboards and alerts, backed by Parquet or a database table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ictalwatch import schemas
from ictalwatch.functions import clock
from ictalwatch.operators.layout import cached
from ictalwatch.sinks.tables import Table, by_day, null_safe_anti_join

DEFAULT_TABLE = "eeg_analysis"
_DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


class FolderStore(Table):
    """Parquet-backed score store, partitioned by the date of ``instr_time``.

    Files are sorted by subject, channel and time, so filters on those columns can skip data using Parquet statistics.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: tuple[str, ...] = ()
    ) -> None:
        partitioning = by_day("instr_time", "instr_date")
        super().__init__(
            spark,
            path,
            schemas.ANALYSIS,
            key,
            partitioning,
            sort=(*schemas.SERIES, "instr_time"),
        )

    def on_days(self, ranges: Sequence[DateRange]) -> DataFrame:
        """Read only the partitions in the given date ranges. An unpartitioned store returns all rows."""
        partition_dates = {
            name: name.partition("=")[2]
            for name in self._folder.names()
            if name.startswith("instr_date=")
        }
        selected = [
            name
            for name, day in partition_dates.items()
            if any(str(first) <= day <= str(last) for first, last in ranges)
        ]
        return self._read(selected) if partition_dates else self.read()

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``start <= instr_time < end``, pruning partitions outside that range."""
        in_range = (col("instr_time") >= clock.timestamp_literal(start)) & (
            col("instr_time") < clock.timestamp_literal(end)
        )
        return self.on_days([(start.date(), (end - _MICROSECOND).date())]).filter(
            in_range
        )


class DatabaseStore:
    """JDBC-backed score store that authenticates with ``POSTGRES_USER`` and ``POSTGRES_PASSWORD``.

    Create the table with the DDL from ``build_table_ddl``; otherwise the first write creates an unpartitioned one.
    Each task inserts in a single transaction. A task that fails just after committing reinserts its rows on retry;
    all readers of the store tolerate these exact duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = DEFAULT_TABLE,
        connections: int = 16,
    ) -> None:
        self.spark = spark
        self.url = url
        self.table = table
        self.connections = connections
        try:
            self._properties = {
                "user": os.environ["POSTGRES_USER"],
                "password": os.environ["POSTGRES_PASSWORD"],
            }
        except KeyError as exc:
            raise RuntimeError(
                f"a database store needs the environment variable {exc}"
            ) from None
        self._properties["preferTimestampNTZ"] = "true"

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by ``instr_time`` range."""
        return self.on_days([(date.min, date.max)])

    def on_days(self, ranges: Sequence[DateRange]) -> DataFrame:
        """Read rows in the given date ranges. Overlapping ranges do not produce duplicates."""
        next_start, max_time = self._extremes("instr_time")
        predicates = []
        for first, last in sorted(ranges) if max_time else []:
            start = max(datetime.combine(first, time.min), next_start)
            end = min(datetime.combine(last, time.max), max_time)
            if start <= end:
                next_start = end + _MICROSECOND
                predicates += self._parts("instr_time", start, next_start)
        return self._fetch(predicates)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``start <= instr_time < end``."""
        return self._fetch(self._parts("instr_time", start, end))

    def latest_window(self) -> datetime | None:
        """Return the maximum ``ingest_time``, creating the table if it does not exist."""
        self._create()
        return self._extremes("ingest_time")[1]

    def windows(self, after: datetime | None, until: datetime) -> DataFrame:
        """Read rows with ``after < ingest_time <= until``."""
        start = (
            self._extremes("ingest_time")[0] if after is None else after + _MICROSECOND
        )
        return self._fetch(self._parts("ingest_time", start, until + _MICROSECOND))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, preserving its partitioning and indexes."""
        self._writer(rows).option("truncate", True).jdbc(
            self.url, self.table, "overwrite", self._properties
        )

    def append(self, rows: DataFrame) -> None:
        """Insert ``rows``."""
        self._writer(rows).jdbc(self.url, self.table, "append", self._properties)

    def append_missing(self, rows: DataFrame) -> None:
        """Append only rows that are not already in the table, making the write idempotent."""
        self._create()
        with cached(rows) as rows:
            bound_exprs = (
                agg_func(name)
                for name in ("instr_time", "ingest_time")
                for agg_func in (F.min, F.max)
            )
            min_instr_time, max_instr_time, min_ingest_time, max_ingest_time = rows.agg(
                *bound_exprs
            ).first()
            if min_instr_time is not None:
                ingest_filter = col("ingest_time").isNull()
                if min_ingest_time is not None:
                    ingest_filter |= col("ingest_time").between(
                        clock.timestamp_literal(min_ingest_time),
                        clock.timestamp_literal(max_ingest_time),
                    )
                existing_df = self.between(
                    min_instr_time, max_instr_time + _MICROSECOND
                ).filter(ingest_filter)
                self.append(
                    null_safe_anti_join(rows, existing_df, schemas.ANALYSIS_COLUMNS)
                )

    def _create(self) -> None:
        empty_df = self.spark.read.schema(schemas.ANALYSIS).parquet()
        self._writer(empty_df).jdbc(self.url, self.table, "ignore", self._properties)

    def _extremes(self, column: str) -> tuple[datetime | None, datetime | None]:
        bounds_query = f'(SELECT min("{column}") AS low, max("{column}") AS high FROM {self.table}) extremes'
        return self.spark.read.jdbc(
            self.url, bounds_query, properties=self._properties
        ).first()

    def _parts(self, column: str, start: datetime, end: datetime) -> list[str]:
        """Build JDBC predicates that split a time range evenly across connections."""
        bounds = [
            start + (end - start) * i / self.connections
            for i in range(self.connections + 1)
        ]
        return [
            f""""{column}" >= '{low}' AND "{column}" < '{high}'"""
            for low, high in pairwise(bounds)
            if low < high
        ]

    def _fetch(self, predicates: list[str]) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates or ["1 = 0"],
            properties=self._properties,
        )
        return df.coalesce(self.connections).to(StructType.fromDDL(schemas.ANALYSIS))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.select(*schemas.ANALYSIS_COLUMNS)
            .repartition(self.connections, *schemas.WINDOW_KEY)
            .write
        )


def build_table_ddl(first_day: date, last_day: date, table: str = DEFAULT_TABLE) -> str:
    """Build the PostgreSQL DDL for a store with one partition per day in the inclusive date range.

    The DDL can be rerun with later dates. Create each partition before its first row arrives.
    """
    days = (first_day + n * _DAY for n in range((last_day - first_day).days + 1))
    partition_statements = (
        f"CREATE TABLE IF NOT EXISTS {table}_{day:%Y%m%d} PARTITION OF {table}"
        f" FOR VALUES FROM ('{day}') TO ('{day + _DAY}');\n"
        for day in days
    )
    template = (
        Path(__file__).with_name("analysis_store.sql").read_text(encoding="utf-8")
    )
    return template.format(table=table) + "".join(partition_statements)


def open_store(spark: SparkSession, location: str) -> FolderStore | DatabaseStore:
    """Open the store at a folder path, or at a JDBC URL with an optional ``#table`` suffix."""
    if location.startswith("jdbc:"):
        return DatabaseStore(spark, *location.rsplit("#", 1))
    return FolderStore(spark, location)
