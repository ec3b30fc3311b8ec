"""Streaming jobs on the raw signal: per-window sample counts, monitoring sessions, and a sample archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    posexplode,
    session_window,
    size,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ictalwatch.functions import clock
from ictalwatch.operators import messages, panes
from ictalwatch.schemas import SERIES
from ictalwatch.settings import WINDOWING, Windowing
from ictalwatch.sinks.tables import (
    DEFAULT_BUCKETS,
    Table,
    by_day,
    by_hash,
    by_time_block,
)
from ictalwatch.sources.messages import stream_messages
from ictalwatch.streaming.gathering import limit_arrow_batches_by_rows, collect_locally
from ictalwatch.streaming.runner import IdempotentAppender, Run
from ictalwatch.streaming.scoring import start_quarantine


def window_count_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``start_window_counts`` upserts into.

    Each partition covers five minutes, so a batch rewrites little more than the open windows.
    """
    schema = (
        "subject_id STRING, channel STRING, window_end TIMESTAMP_NTZ, instr_time TIMESTAMP_NTZ, "
        "num_datapoints INT, is_complete BOOLEAN"
    )
    return Table(
        spark,
        path,
        schema,
        (*SERIES, "window_end"),
        by_time_block("window_end", 5 * clock.MINUTE_S),
    )


def start_window_counts(
    spark: SparkSession,
    source: str,
    target: str,
    run: Run,
    windowing: Windowing = WINDOWING,
) -> list[StreamingQuery]:
    """Upsert the current sample count of every window, open or closed, into the ``target`` table."""
    counts = (
        messages.decode(stream_messages(spark, source, **run.source_options))
        .withColumn("event_time", clock.to_zoned("ingest_time"))
        .withWatermark("event_time", f"{windowing.watermark_s} seconds")
        .groupBy(
            *SERIES,
            window(
                "event_time",
                f"{windowing.size_s} seconds",
                f"{windowing.hop_s} seconds",
            ),
        )
        .agg(
            F.max("time_us").alias("time_us"),
            count("*").cast("int").alias("num_datapoints"),
        )
        .withColumn("instr_time", clock.from_epoch_micros("time_us"))
        .withColumn("window_end", clock.from_zoned("window.end"))
        .withColumn("is_complete", col("num_datapoints") >= windowing.min_samples)
    )
    table = window_count_table(spark, target)
    return [
        run.start(
            "window_counts",
            counts.select(table.columns),
            lambda batch, _: table.upsert(batch),
            "update",
        )
    ]


def session_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``start_sessions`` appends to."""
    schema = "subject_id STRING, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, n_samples BIGINT, n_channels INT"
    return Table(
        spark,
        path,
        schema,
        ("subject_id", "first_time"),
        by_day("first_time", "first_date"),
    )


def start_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    run: Run,
    windowing: Windowing = WINDOWING,
) -> list[StreamingQuery]:
    """Append each subject's monitoring sessions to ``target`` as they close, after a gap longer than a window."""
    samples = messages.decode(stream_messages(spark, source, **run.source_options))
    pane_samples = samples.withColumn(
        "piece", clock.tumbling_window("ingest_time", windowing.hop_s).end
    )
    pane_stats = collect_locally(
        pane_samples, [*SERIES, "piece"], ["ingest_time"]
    ).select(
        *SERIES,
        array(array_min("ingest_time"), array_max("ingest_time")).alias("edges"),
        size("ingest_time").alias("n_samples"),
    )
    # A pane is too short to contain a session gap, so its min and max times give the same sessions as all its samples.
    sessions = (
        pane_stats.select("*", posexplode("edges").alias("edge", "time"))
        .withColumn("event_time", clock.to_zoned("time"))
        .withWatermark("event_time", f"{windowing.watermark_s} seconds")
        .groupBy(
            "subject_id", session_window("event_time", f"{windowing.size_s} seconds")
        )
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum(when(col("edge") == 0, col("n_samples"))).alias("n_samples"),
            size(collect_set("channel")).alias("n_channels"),
        )
    )
    table = session_table(spark, target)
    with limit_arrow_batches_by_rows(spark):
        return [
            run.start(
                "sessions", sessions.select(table.columns), IdempotentAppender(table)
            )
        ]


def archive_table(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the table that ``start_archive`` appends to, partitioned by day and subject hash bucket.

    Each file holds one batch's samples, sorted by series and time. The duplicate check for a batch therefore reads only
    that batch's buckets, and within them skips the row groups of other time ranges and subjects.
    """
    schema = "subject_id STRING, channel STRING, instr_time TIMESTAMP_NTZ, ingest_time TIMESTAMP_NTZ, voltage FLOAT"
    key = (*SERIES, "instr_time")
    partitioning = [by_day("instr_time", "instr_date"), by_hash("subject_id", buckets)]
    return Table(spark, path, schema, key, partitioning, sort=key)


def start_archive(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    run: Run,
    buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Archive deduplicated samples in ``target``, keeping the first occurrence however late a duplicate arrives.

    Stateful deduplication would need unbounded state, so each batch is checked against the archive instead.
    """
    table = archive_table(spark, target, buckets)

    def archive_batch(samples: DataFrame, _: int) -> None:
        deduplicated = panes.explode_panes(
            panes.build_deduplicated_panes(samples), "ingest_time", "voltage"
        )
        table.append_missing(
            deduplicated.withColumn("instr_time", clock.from_epoch_micros("time_us"))
        )

    records = stream_messages(spark, source, **run.source_options)
    return [
        run.start("archive", messages.decode(records), archive_batch),
        start_quarantine(records, quarantine, run),
    ]
