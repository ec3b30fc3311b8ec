"""The live scoring job, which reads sample messages and emits one score per series and closed window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, size, window
from pyspark.sql.streaming import StreamingQuery

from ictalwatch.functions import clock
from ictalwatch.operators import alerts, messages, windows
from ictalwatch.operators.layout import cached
from ictalwatch.schemas import SERIES
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing
from ictalwatch.sinks.quarantine import message_quarantine
from ictalwatch.sinks.store import open_store
from ictalwatch.sinks.tables import Table, by_day
from ictalwatch.sources.messages import stream_messages
from ictalwatch.streaming.gathering import (
    limit_arrow_batches_by_bytes,
    collect_runs,
    merge_runs,
)
from ictalwatch.streaming.runner import IdempotentAppender, BatchHandler, Run


def score_stream(
    samples: DataFrame, windowing: Windowing = WINDOWING, only_window: str | None = None
) -> DataFrame:
    """Score a stream of samples. A window is emitted once, when the watermark on ingest time has passed its end.

    A late sample is dropped from closed windows but still counts toward open ones. If the column named by
    ``only_window`` holds the end of one of a sample's windows, the row is assigned to that window only.
    """
    keys = [*SERIES, "pane_end", *([only_window] if only_window else [])]
    pane_samples = samples.withColumn(
        "pane_end", clock.tumbling_window("ingest_time", windowing.hop_s).end
    )
    windowed_runs = (
        collect_runs(pane_samples, keys)
        # All samples in a pane fall in the same windows, so the latest ingest time can serve as their event time.
        .select(*keys, "run", clock.to_zoned("ingest_time").alias("event_time"))
        .withWatermark("event_time", f"{windowing.watermark_s} seconds")
        .withColumn(
            "window",
            window(
                "event_time",
                f"{windowing.size_s} seconds",
                f"{windowing.hop_s} seconds",
            ),
        )
    )
    if only_window:
        windowed_runs = windowed_runs.filter(
            isnull(only_window) | (col(only_window) == clock.from_zoned("window.end"))
        )
    closed_windows = (
        windowed_runs.groupBy(*SERIES, "window")
        .agg(
            collect_list("run").alias("runs"),
            F.sum(size("run.voltage")).alias("n_samples"),
        )
        .select(
            *SERIES,
            clock.from_zoned("window.end").alias("window_end"),
            "runs",
            "n_samples",
        )
    )
    return windows.score_windows(merge_runs(closed_windows), windowing)


def start_quarantine(records: DataFrame, quarantine: str, run: Run) -> StreamingQuery:
    """Start a query that appends a stream's undecodable records to the ``quarantine`` table."""
    table = message_quarantine(records.sparkSession, quarantine)
    return run.start(
        "quarantine",
        messages.find_undecodable_records(records),
        IdempotentAppender(table),
    )


def _start_scoring_queries(
    spark: SparkSession,
    source: str,
    handler: BatchHandler,
    quarantine: str,
    run: Run,
    windowing: Windowing,
) -> list[StreamingQuery]:
    """Start one query that passes the scores to ``handler``, and one that quarantines undecodable records."""
    records = stream_messages(spark, source, **run.source_options)
    with limit_arrow_batches_by_bytes(spark):
        scoring_query = run.start(
            "scores", score_stream(messages.decode(records), windowing), handler
        )
    return [scoring_query, start_quarantine(records, quarantine, run)]


def start_scoring(
    spark: SparkSession,
    source: str,
    store: str,
    quarantine: str,
    run: Run,
    windowing: Windowing = WINDOWING,
) -> list[StreamingQuery]:
    """Score the messages from ``source`` (a topic or folder) and append each window to ``store`` exactly once.

    The store is a folder or a JDBC URL.
    """
    return _start_scoring_queries(
        spark,
        source,
        IdempotentAppender(open_store(spark, store)),
        quarantine,
        run,
        windowing,
    )


def subject_alert_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``start_scoring_with_alerts`` appends its alerts to."""
    schema = (
        "subject_id STRING, ingest_time TIMESTAMP_NTZ, n_scored INT, n_alerting INT, "
        "peak_channel STRING, peak_indicator FLOAT"
    )
    return Table(
        spark,
        path,
        schema,
        ("subject_id", "ingest_time"),
        by_day("ingest_time", "ingest_date"),
    )


def start_scoring_with_alerts(
    spark: SparkSession,
    source: str,
    store: str,
    alert_table: str,
    quarantine: str,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> list[StreamingQuery]:
    """Score messages into ``store``, and alert once per subject and timestamp if any channel exceeds the threshold.

    All channels of a window close in the same micro-batch, so alerting is stateless.
    """
    append_scores = IdempotentAppender(open_store(spark, store))
    append_alerts = IdempotentAppender(subject_alert_table(spark, alert_table))

    def write_scores_and_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as scores:
            append_scores(scores, batch_id)
            append_alerts(alerts.subject_alerts(scores, threshold), batch_id)

    return _start_scoring_queries(
        spark, source, write_scores_and_alerts, quarantine, run, windowing
    )
