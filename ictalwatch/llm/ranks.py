"""Distributed row numbering that avoids a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from ictalwatch.operators.sequences import with_running_sum
from ictalwatch.session import materialize


def with_row_offset(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Add ``rows_before`` (0-based row number per key, sorted by ``order_by``) and ``rows_total`` (row count per key).

    Rows are range partitioned evenly, so a skewed key is spread across many tasks. Ties are broken arbitrarily.
    Sampling the range boundaries scans ``df`` a second time, so it should be cheap to compute.
    """
    partitioned_df = df.withColumn("_order", order_by).repartitionByRange(
        *keys, "_order"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    return with_running_sum(
        partitioned_df, keys, "_order", col("_range"), rows=lit(1)
    ).drop("_order", "_range")
