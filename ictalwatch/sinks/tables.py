"""Plain Parquet tables with writes that can be retried after a failure.

Any Parquet reader can open these tables. Each supports a single writer at a time. A write lists and reads only the
affected partitions, so its cost depends on their size rather than on the total number of partitions.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, session_window, struct
from pyspark.sql.types import StructType

from ictalwatch.folders import Folder
from ictalwatch.functions import clock
from ictalwatch.operators.layout import cached

# Above this many time ranges, evaluating the filter costs more than row group skipping saves.
_MAX_RANGES = 64
# A table's number of hash buckets must never change once it has rows.
DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Partitioning:
    """Partition column ``name``, computed from the ``source`` column by the ``value`` expression."""

    name: str
    data_type: str
    source: str
    value: Column
    follows_time: bool = True


def by_day(time_col: str, partition_col: str) -> Partitioning:
    """Partition by the UTC date of ``time_col``."""
    return Partitioning(partition_col, "DATE", time_col, col(time_col).cast("date"))


def by_time_block(time_col: str, block_s: int) -> Partitioning:
    """Partition by ``time_col`` in intervals of ``block_s`` seconds."""
    return Partitioning(
        "time_block", "BIGINT", time_col, clock.time_block(time_col, block_s)
    )


def by_hash(column: str, buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets, so a key lookup reads only one bucket."""
    return Partitioning(
        "bucket", "INT", column, pmod(F.hash(column), lit(buckets)), follows_time=False
    )


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows with no matching join key in ``other_df``, treating nulls as equal."""
    return rows.join(
        other_df.select(struct(*key).alias("_key")),
        struct(*key) == col("_key"),
        "left_anti",
    )


class Table:
    """Parquet table with a declared schema. ``key`` identifies a row and defaults to all columns.

    ``partitioning`` lists the partition columns, outermost first. Unless ``rebalance`` is disabled, rows are
    shuffled to produce a few evenly sized files per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partitioning: Partitioning | Sequence[Partitioning] = (),
        sort: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.sort = sort
        self.rebalance = rebalance
        self.partitioning = (
            [partitioning]
            if isinstance(partitioning, Partitioning)
            else list(partitioning)
        )
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.key = list(key or self.columns)
        self._levels = [spec.name for spec in self.partitioning]
        self._level_values = [spec.value.alias(spec.name) for spec in self.partitioning]
        self._stored_schema = ", ".join(
            [schema, *(f"{spec.name} {spec.data_type}" for spec in self.partitioning)]
        )
        self._folder = Folder(spark, path)
        self._staged = self._folder / "_upsert/rows"

    def is_empty(self) -> bool:
        """Return True if no write was ever committed. The folder is listed only if ``_SUCCESS`` is missing."""
        return not (self._folder / "_SUCCESS").exists() and all(
            name[0] in "_." for name in self._folder.names()
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(*([self.path] if self._folder.exists() else [])).select(
            self.columns
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` map to, without listing any others."""
        affected_partitions = (
            []
            if self.is_empty()
            else rows.select(self._level_values).distinct().collect()
        )
        return self._read(self._existing(affected_partitions))

    def read_near(self, rows: DataFrame, reach_s: int = 0) -> DataFrame:
        """Read a superset of the existing rows that match ``rows`` on the partition source columns.

        Timestamps match within a tolerance of ``reach_s`` seconds. Each contiguous time range in the input is looked
        up separately, so a lagging clock adds only its own minutes to the scan, not the gap up to the other ranges.
        """
        source_cols = [spec.source for spec in self.partitioning]
        time_col = next(
            (spec.source for spec in self.partitioning if spec.follows_time), None
        )
        if time_col is None:
            return self.read_partitions_of(rows)
        tolerance = clock.seconds(reach_s)
        if reach_s:
            rows = rows.withColumn(
                time_col,
                explode(
                    array(
                        col(time_col) - tolerance, time_col, col(time_col) + tolerance
                    )
                ),
            )
        ranges = (
            rows.groupBy(
                *self._level_values,
                clock.tumbling_window(time_col, clock.MINUTE_S).start.alias("_minute"),
            )
            .agg(*(array(F.min(name), F.max(name)).alias(name) for name in source_cols))
            .groupBy(*self._levels, session_window("_minute", "1 minute"))
            .agg(
                *(
                    array(F.min(col(name)[0]), F.max(col(name)[1])).alias(name)
                    for name in source_cols
                )
            )
            .select(*self._levels, *source_cols)
            .collect()
        )

        def in_range(name: str, low: object, high: object) -> Column:
            if isinstance(low, datetime):
                return col(name).between(
                    clock.timestamp_literal(low) - tolerance,
                    clock.timestamp_literal(high) + tolerance,
                )
            return col(name).between(low, high)

        existing_df = self._read(self._existing(ranges))
        if not 0 < len(ranges) <= _MAX_RANGES:
            return existing_df
        predicates = (
            reduce(
                operator.and_, (in_range(name, *bounds[name]) for name in source_cols)
            )
            for bounds in ranges
        )
        return existing_df.filter(reduce(operator.or_, predicates))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Raise ``FileExistsError`` if the folder contains unexpected entries."""
        allowed_prefixes = (
            "_",
            ".",
            f"{self._levels[0]}=" if self._levels else "part-",
        )
        if unexpected_entries := [
            name
            for name in self._folder.names()
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} isn't a table of this kind: it holds {unexpected_entries[0]}"
            )
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without checking for existing keys."""
        self.recover()
        self._writer(rows).mode("append").parquet(self.path)

    def append_missing(self, rows: DataFrame) -> None:
        """Append only rows whose key is not already in the table, making the write idempotent."""
        self.recover()
        if self.is_empty():
            self.append(rows)
            return
        with cached(rows) as incoming_df:
            existing_df = (
                self.read_near(incoming_df)
                if self._key_fixes_partition
                else self.read()
            )
            self.append(null_safe_anti_join(incoming_df, existing_df, self.key))

    def upsert(self, rows: DataFrame, matched_df: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key, rewriting only the affected partitions.

        If the key does not determine the partition, finding the rows to replace requires a full table scan unless
        they are passed as ``matched_df``. New partitions are fully staged before any existing one is overwritten.
        """
        self.recover()
        if self.is_empty():
            self.append(rows)
            return
        with cached(rows) as incoming_df:
            affected_partitions_df = incoming_df.select(self._level_values)
            if not self._key_fixes_partition:
                replaced_df = (
                    self.read().join(incoming_df, self.key, "left_semi")
                    if matched_df is None
                    else matched_df
                )
                affected_partitions_df = affected_partitions_df.union(
                    replaced_df.select(self._level_values)
                )
            partitions_to_rewrite = self._existing(
                affected_partitions_df.distinct().collect()
            )
            if not partitions_to_rewrite:
                self.append(incoming_df)
                return
            merged_df = null_safe_anti_join(
                self._read(partitions_to_rewrite), incoming_df, self.key
            ).union(incoming_df.select(self.columns))
            self._writer(merged_df).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(str(self._staged))
        self._publish_staged()
        for stale_partition in (
            name for name in partitions_to_rewrite if not (self._staged / name).exists()
        ):
            self._read([]).write.mode("overwrite").parquet(
                str(self._folder / stale_partition)
            )

    def recover(self) -> None:
        """Complete an upsert that was interrupted during the partition swap, using its fully staged data."""
        if (self._staged / "_SUCCESS").exists() and not (
            self._staged / "_PUBLISHED"
        ).exists():
            self._publish_staged()

    @property
    def _key_fixes_partition(self) -> bool:
        return bool(self.partitioning) and all(
            spec.source in self.key for spec in self.partitioning
        )

    def _existing(self, partitions: Iterable[Row]) -> list[str]:
        """Return the paths of the given partitions that exist, relative to the table root."""
        names = {
            "/".join(f"{column}={partition[column]}" for column in self._levels)
            for partition in partitions
        }
        return sorted(name for name in names if (self._folder / name).exists())

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        reader = reader.option("basePath", self.path) if partitions else reader
        return reader.parquet(
            *(f"{self._folder}/{name}" for name in partitions)
        ).select(self.columns)

    def _publish_staged(self) -> None:
        staged_df = self.spark.read.schema(self._stored_schema).parquet(
            str(self._staged)
        )
        writer = staged_df.sortWithinPartitions(*self._levels, *self.sort).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *self._levels
        ).parquet(self.path)
        (self._staged / "_PUBLISHED").touch()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.partitioning:
            return rows.select(self.columns).write
        rows = rows.select(*self.columns, *self._level_values)
        if self.rebalance:
            # Only AQE can split a skewed partition. Stateful streams run without AQE, but their batches are bounded.
            aqe_enabled = (
                rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            rows = (
                rows.hint("rebalance", *self._levels)
                if aqe_enabled
                else rows.repartition(*self._levels)
            )
        return rows.sortWithinPartitions(*self._levels, *self.sort).write.partitionBy(
            *self._levels
        )


def save(
    rows: DataFrame,
    path: str,
    partitioning: Partitioning | Sequence[Partitioning] = (),
    sort: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(
        rows.sparkSession,
        path,
        rows.schema.toNullable().toDDL(),
        partitioning=partitioning,
        sort=sort,
    )
    table.replace(rows)
    return table.read()
