"""Read-only dashboard queries that run directly against an existing ``store`` (a directory or a JDBC URL).

Time ranges are half-open, ``[start, end)``, in instrument time. Only the date partitions in the range are scanned.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit

from ictalwatch.functions import clock
from ictalwatch.operators import observers
from ictalwatch.schemas import SERIES
from ictalwatch.settings import ALERT_THRESHOLD
from ictalwatch.sinks.store import DateRange, open_store


def read_scores(
    spark: SparkSession,
    store: str,
    start: datetime,
    end: datetime,
    subject: str | None = None,
    channel: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Read scores in a time range, newest first, optionally limited to a subject, channel or scores above threshold."""
    scores_df = _filter_series(
        open_store(spark, store).between(start, end), subject, channel
    )
    scores_df = (
        scores_df
        if threshold is None
        else scores_df.filter(col("abnormality_indicator") > threshold)
    )
    return scores_df.orderBy(desc("instr_time"), *SERIES)


def shift_dashboards(
    spark: SparkSession,
    store: str,
    shifts: DataFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Summarize per-channel activity and latest state for the subject monitored in each shift."""
    return observers.build_shift_dashboards(
        open_store(spark, store).on_days(_get_shift_date_ranges(shifts)),
        shifts,
        threshold,
    )


def subject_dashboard(
    spark: SparkSession,
    store: str,
    subject: str,
    start: datetime,
    end: datetime | None = None,
    channel: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Summarize per-channel activity and latest state for one subject over a time range, which may be open-ended."""
    shift_df = spark.range(1).select(
        col("id").alias("shift_id"),
        col("id").alias("observer_id"),
        lit(subject).alias("subject_id"),
        clock.timestamp_literal(start).alias("shift_start"),
        (
            lit(None).cast("timestamp_ntz")
            if end is None
            else clock.timestamp_literal(end)
        ).alias("shift_end"),
    )
    scores_df = _filter_series(
        open_store(spark, store).on_days(_get_shift_date_ranges(shift_df)),
        subject,
        channel,
    )
    return observers.build_shift_dashboards(scores_df, shift_df, threshold).drop(
        "shift_id", "observer_id"
    )


def _filter_series(
    df: DataFrame, subject: str | None, channel: str | None
) -> DataFrame:
    for column, value in zip(SERIES, (subject, channel)):
        df = df if value is None else df.filter(col(column) == value)
    return df


def _get_shift_date_ranges(shifts: DataFrame) -> list[DateRange]:
    """Return the date ranges covered by the shifts, one per distinct start date."""
    start_date = greatest(
        col("shift_start").cast("date"), lit(str(date.min)).cast("date")
    )
    end_date = least(
        (col("shift_end") - clock.micros_to_interval(lit(1))).cast("date"),
        lit(str(date.max)).cast("date"),
    )
    return [
        tuple(row)
        for row in shifts.filter(start_date <= end_date)
        .groupBy(start_date)
        .agg(F.max(end_date))
        .collect()
    ]
