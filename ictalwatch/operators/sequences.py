"""Ordered per-key computations that stay parallel under heavy key skew.

A plain ``Window.partitionBy(key)`` sends all of a key's rows to one task. Here the ordering column is bucketed into
*blocks*, one hour long by default. Rows are processed per key and block, and only one or two rows per block take part
in the cross-block step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    make_interval,
    posexplode,
    sequence,
    session_window,
    when,
)

from ictalwatch.functions import clock

# An aggregate of a named column that can also merge its own partial results, such as ``F.sum`` or ``F.max``.
MergeFunction = Callable[[str], Column]


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_gap_s: int,
    **merge_funcs: MergeFunction,
) -> DataFrame:
    """Return one row per key and session, where a gap of more than ``max_gap_s`` seconds starts a new session.

    Each session has ``first_time``, ``last_time`` and every column named in ``merge_funcs``, aggregated by its
    function. Sessions are built per block, and only those near a block boundary are then merged across blocks.
    """
    max_gap = clock.seconds(max_gap_s)
    merge_funcs = {"first_time": F.min, "last_time": F.max, **merge_funcs}
    aggregates = [
        merge_func(name).alias(name) for name, merge_func in merge_funcs.items()
    ]
    partial_sessions = (
        df.withColumns(
            {
                "first_time": col(time),
                "last_time": col(time),
                "_block": clock.time_block(time),
            }
        )
        .groupBy(*keys, "_block", session_window(time, f"{max_gap_s} seconds"))
        .agg(*aggregates)
        .drop("session_window")
    )
    is_interior = clock.time_block(col("first_time") - max_gap) == clock.time_block(
        col("last_time") + max_gap
    )
    gap_duration = make_interval(
        secs=(col("last_time") + max_gap - col("first_time")).cast("decimal(18, 6)")
    )
    return (
        partial_sessions.withColumn("_block", when(is_interior, col("_block")))
        .groupBy(*keys, "_block", session_window("first_time", gap_duration))
        .agg(*aggregates)
        .select(*keys, *merge_funcs)
    )


def with_run_start(
    df: DataFrame, keys: Sequence[str], time: str, max_gap_s: int
) -> DataFrame:
    """Add ``run_start`` to each row: the ``first_time`` of its session, as defined by ``sessionize``."""
    max_gap = clock.seconds(max_gap_s)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    session_start = when(col(time) - lag(time).over(block_window) > max_gap, col(time))
    # Rows in a block's first session get a null start here, since that session may have begun in an earlier block.
    rows = df.withColumn("_block", clock.time_block(time)).withColumn(
        "_start", F.max(session_start).over(block_window)
    )

    block_summaries = rows.groupBy(*keys, "_block").agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.max("_start").alias("_last_start"),
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    continues_session = col("_first") - lag("_last").over(cross_block_window) <= max_gap
    previous_start = F.max(greatest("_fresh", "_last_start")).over(
        cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_session_starts = block_summaries.withColumn(
        "_fresh", when(continues_session, None).otherwise(col("_first"))
    ).select(*keys, "_block", coalesce("_fresh", previous_start).alias("_opening"))
    return rows.join(first_session_starts, [*keys, "_block"]).select(
        *df.columns, coalesce("_start", "_opening").alias("run_start")
    )


def detect_changes(
    df: DataFrame, keys: Sequence[str], time: str, value_col: str
) -> DataFrame:
    """Return the rows where ``value_col`` differs from the key's previous value, which is added as ``previous``.

    Values must not be null. A key's first row counts as a change from null.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    rows = df.withColumn("_block", clock.time_block(time)).withColumns(
        {
            "previous": lag(value_col).over(block_window),
            "_next": lead(value_col).over(block_window),
        }
    )
    is_boundary = col("previous").isNull() | col("_next").isNull()
    is_change = ~col("previous").eqNullSafe(col(value_col))
    cross_block_window = Window.partitionBy(
        *keys, when(~is_boundary, col("_block"))
    ).orderBy(time)
    return (
        rows.filter(is_boundary | is_change)
        .withColumn(
            "previous", coalesce("previous", lag(value_col).over(cross_block_window))
        )
        .filter(is_change)
        .drop("_block", "_next")
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, **values: Column
) -> DataFrame:
    """Add each value's maximum over the key's preceding rows (``<name>_before``) and all its rows (``<name>_total``).

    ``block`` must be non-decreasing in the ``order`` column. ``<name>_before`` is null in a key's first row.
    """
    return _with_running_aggregate(df, keys, order, block, F.max, values)


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, **values: Column
) -> DataFrame:
    """Add running and total sums, as ``with_running_max`` does maxima. ``<name>_before`` is 0 in a key's first row."""
    return _with_running_aggregate(df, keys, order, block, F.sum, values).fillna(
        0, [f"{name}_before" for name in values]
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    merge_func: MergeFunction,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates per block, prepending a seed row that holds the aggregate of all preceding blocks."""
    inputs = {f"_{name}": value for name, value in values.items()}
    rows = df.withColumns({"_block": block, "_is_real": lit(True), **inputs})
    block_summaries = rows.groupBy(*keys, "_block").agg(
        *(merge_func(name).alias(name) for name in inputs)
    )
    all_blocks = Window.partitionBy(*keys)
    preceding_blocks = all_blocks.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = block_summaries.select(
        *keys,
        "_block",
        *(merge_func(name).over(preceding_blocks).alias(name) for name in inputs),
        *(merge_func(name).over(all_blocks).alias(f"{name}_total") for name in inputs),
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_real", order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.unionByName(seed_rows, allowMissingColumns=True)
        .select(
            *df.columns,
            "_is_real",
            *(
                merge_func(f"_{name}").over(preceding_rows).alias(f"{name}_before")
                for name in values
            ),
            *(
                first(f"_{name}_total").over(preceding_rows).alias(f"{name}_total")
                for name in values
            ),
        )
        .filter("_is_real")
        .drop("_is_real")
    )


def with_lookback_blocks(
    df: DataFrame, time: str, lookback_s: int, block_s: int = clock.HOUR_S
) -> DataFrame:
    """Add a time ``block``, and copy the last ``lookback_s`` seconds of each block into the next.

    Computations that need at most this lookback can then run per block. ``is_copy`` marks the rows to drop afterwards.
    """
    block_s = max(block_s, lookback_s)
    first_block = clock.time_block(time, block_s)
    last_block = clock.time_block(col(time) + clock.seconds(lookback_s), block_s)
    replicated = df.select(
        "*", posexplode(sequence(first_block, last_block)).alias("is_copy", "block")
    )
    return replicated.withColumn("is_copy", col("is_copy") > 0)


def magnitude_block(value_col: str, steps_per_doubling: int) -> Column:
    """Map a 32-bit float column to a monotonically non-decreasing block number.

    Blocks are spaced logarithmically, like the floats themselves, so for any distribution there are at most about
    ``600 * steps_per_doubling`` blocks, each with about ``2^23 / steps_per_doubling`` distinct values.
    """
    steps_sql = f"floor((log2(abs({value_col})) + 150) * {steps_per_doubling:d})"
    return expr(
        f"CASE WHEN {value_col} > 0 THEN {steps_sql} WHEN {value_col} < 0 THEN -{steps_sql} ELSE 0 END"
    )
