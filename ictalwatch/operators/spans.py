"""Range joins between timestamped rows and time spans (seizure notes, observer shifts) of the same subject.

Joining on the subject alone would build the cross product of a subject's rows and spans in a single task. Spans are
therefore split into hour blocks, and the block becomes part of the join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence

from ictalwatch.functions import clock


def get_monitored_periods(analysis: DataFrame, time: str = "ingest_time") -> DataFrame:
    """Return each subject's first and last ``time``."""
    return analysis.groupBy("subject_id").agg(
        F.min(time).alias("monitored_from"), F.max(time).alias("monitored_to")
    )


def explode_hour_blocks(start: Column | str, end: Column | str) -> Column:
    """Generate one row per hour block from ``start`` to ``end``."""
    return explode(sequence(clock.time_block(start), clock.time_block(end)))


def split_into_blocks(
    spans: DataFrame, start: str, end: str, periods: DataFrame
) -> DataFrame:
    """Return one row per span and hour ``block`` that it overlaps. A null end means that the span is still open.

    Blocks are limited to the subject's monitored period, which bounds the output for open-ended or mistyped spans.
    """
    clipped_start = greatest(start, "monitored_from")
    clipped_end = least(end, "monitored_to")
    monitored_spans = spans.join(periods, "subject_id").filter(
        col("monitored_to").isNotNull() & (clipped_start <= clipped_end)
    )
    return monitored_spans.select(
        *spans.columns, explode_hour_blocks(clipped_start, clipped_end).alias("block")
    )


def join_spans(
    df: DataFrame,
    span_blocks: DataFrame,
    range_condition: str,
    how: str = "inner",
    time: str = "ingest_time",
) -> DataFrame:
    """Join each row to the spans that contain its ``time``, according to the SQL predicate ``range_condition``.

    A row belongs to exactly one block, so it matches each span at most once.
    """
    spans = span_blocks.withColumnRenamed("subject_id", "span_subject")
    same_block = (col("subject_id") == col("span_subject")) & (
        clock.time_block(time) == col("block")
    )
    return df.join(spans, same_block & expr(range_condition), how).drop(
        "span_subject", "block"
    )
