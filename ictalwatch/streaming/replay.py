"""Replay a stored log through the scoring stream to process a backlog, test a restart, or measure late data loss.

The log is split into deliveries that are published to an inbox folder one at a time, each becoming a micro-batch.
``workspace`` is a new folder for the deliveries and the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ictalwatch import schemas
from ictalwatch.folders import Folder
from ictalwatch.functions import clock
from ictalwatch.operators import lateness, messages
from ictalwatch.operators.layout import broadcast_if_fits
from ictalwatch.operators.sequences import with_running_max, with_running_sum
from ictalwatch.session import materialize, overriding, shuffle_partitions
from ictalwatch.settings import MAX_BATCH_RECORDS, WINDOWING, Windowing
from ictalwatch.sinks.store import FolderStore
from ictalwatch.sources.messages import read_messages
from ictalwatch.sources.tables import stream_table
from ictalwatch.streaming.gathering import limit_arrow_batches_by_bytes
from ictalwatch.streaming.runner import IdempotentAppender, Run
from ictalwatch.streaming.scoring import score_stream, start_scoring

_MAX_OPEN_FILES = 8
_DELIVERY_BLOCK_BITS = 16
_RECORDS_PER_STATE_STORE = 1_000_000

# Deliveries are read in full, so statistics would only slow down writes, as would dictionary-encoding unique values.
_DELIVERY_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("msg_offset", "msg_value", "time_us")
    },
}

# Callable that starts a job's streaming queries on a source.
Job = Callable[[str, Run], list[StreamingQuery]]


def in_time_order(
    spark: SparkSession, log: str, workspace: str, max_records: int = MAX_BATCH_RECORDS
) -> Iterator[str]:
    """Publish a Parquet log in batches of about ``max_records``, oldest first, yielding the source path after each.

    A stored log's files may be out of time order, so reading a few at a time would leave samples behind the
    watermark. If the log fits in one batch, its own path is yielded.
    """
    records = read_messages(spark, log)
    if records.count() <= max_records:
        yield log
    else:
        deliveries = _with_delivery(records, col("broker_time"), max_records)
        yield from (inbox for _, inbox in _publish_deliveries(deliveries, workspace))


def run_until_caught_up(
    spark: SparkSession, sources: Iterable[str], job: Job, workspace: str
) -> list[StreamingQuery]:
    """Run a job, processing all available data after each item of ``sources``, and return its stopped queries.

    ``sources`` yields the same source each time it grows. The job keeps running in between, because a restart has to
    rebuild its state from the changes of earlier batches.
    """
    run = Run(f"{workspace}/checkpoint", live=True, interval="0 seconds")
    queries = []
    try:
        for source in sources:
            if not queries:
                with overriding(spark, _stream_settings(spark)):
                    queries = job(source, run)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return queries


def score_backlog(
    spark: SparkSession,
    log: str,
    store: str,
    quarantine: str,
    workspace: str,
    max_records: int = MAX_BATCH_RECORDS,
    windowing: Windowing = WINDOWING,
) -> None:
    """Run the scoring stream over a stored log in bounded batches, appending to ``store`` without dropping samples."""

    def start_job(source: str, run: Run) -> list[StreamingQuery]:
        return start_scoring(spark, source, store, quarantine, run, windowing)

    run_until_caught_up(
        spark, in_time_order(spark, log, workspace, max_records), start_job, workspace
    )


def replay_with_restart(
    records: DataFrame,
    store: str,
    workspace: str,
    stop_after_s: int = 20,
    windowing: Windowing = WINDOWING,
    max_records: int = MAX_BATCH_RECORDS,
) -> DataFrame:
    """Run the scoring job on the log's first ``stop_after_s`` seconds, stop it, and resume it on the rest.

    Returns the stored rows, which match those of an uninterrupted run, with the ``run_no`` that wrote each row.
    """
    spark = records.sparkSession
    restart_time = records.agg(F.min("broker_time")).scalar() + clock.seconds(
        stop_after_s
    )
    delivery = when(col("broker_time") < restart_time, 0).otherwise(col("delivery") + 1)
    deliveries = _with_delivery(records, col("broker_time"), max_records).withColumn(
        "delivery", delivery
    )

    def start_job(source: str, run: Run) -> list[StreamingQuery]:
        return start_scoring(
            spark, source, store, f"{workspace}/quarantine", run, windowing
        )

    target = FolderStore(spark, store)
    first_run_scores = target.read()
    published = _publish_deliveries(deliveries, workspace)
    for delivery_id, inbox in islice(published, 1):
        run_until_caught_up(spark, [inbox], start_job, workspace)
        if delivery_id == 0:
            first_run_scores = materialize(target.read())
    run_until_caught_up(spark, (inbox for _, inbox in published), start_job, workspace)
    first_run_keys = first_run_scores.select(
        *schemas.WINDOW_KEY, lit(1).alias("run_no")
    )
    scores = (
        target.read()
        .join(first_run_keys, list(schemas.WINDOW_KEY), "left")
        .fillna(2, "run_no")
    )
    return scores.select(*schemas.ANALYSIS_COLUMNS, "run_no")


def assign_deliveries_by_arrival(
    records: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Decode the log's samples and assign ``delivery`` numbers in broker arrival order.

    A late sample arrived after the preceding samples in its partition, so it is ordered after the latest of them. The
    watermark only advances between deliveries, and a replayed delivery can span hours. Deliveries are therefore split
    not only by size, but also between each late sample's arrival and the closing of the windows it misses.
    """
    samples = messages.decode(records).drop("instr_time")
    arrivals = materialize(lateness.with_max_preceding_time(samples, "ingest_time"))
    arrival_time = greatest(
        "ingest_time", col("latest_before") + clock.micros_to_interval(lit(1))
    )
    deliveries = _with_delivery(arrivals, arrival_time, MAX_BATCH_RECORDS)
    return _split_deliveries_at(
        deliveries, arrival_time, _find_watermark_boundaries(arrivals, windowing)
    ).select(*samples.columns, "delivery")


def score_deliveries(
    samples: DataFrame,
    store: str,
    workspace: str,
    windowing: Windowing = WINDOWING,
    max_records: int = MAX_BATCH_RECORDS,
) -> StreamingQuery:
    """Score samples into ``store`` with a single query, in ascending ``delivery`` order, and return the stopped query.

    The query's watermark drops late samples from windows closed by earlier deliveries. Deliveries are coalesced into
    micro-batches of about ``max_records`` samples, which gives the same result as one micro-batch per delivery.
    """
    spark = samples.sparkSession
    coalesced = _coalesce_deliveries(samples, max_records, windowing)

    def start_job(source: str, run: Run) -> list[StreamingQuery]:
        stream = stream_table(
            spark, source, coalesced.drop("delivery").schema.toNullable().toDDL()
        )
        scores = score_stream(stream, windowing, only_window="only_window")
        with limit_arrow_batches_by_bytes(spark):
            return [
                run.start(
                    "scores", scores, IdempotentAppender(FolderStore(spark, store))
                )
            ]

    sources = chain(
        [str(_create_inbox(spark, workspace))],
        (inbox for _, inbox in _publish_deliveries(coalesced, workspace)),
    )
    return run_until_caught_up(spark, sources, start_job, workspace)[0]


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that keep the cost of a micro-batch independent of the log's size."""
    n_state_stores = max(
        2 * spark.sparkContext.defaultParallelism,
        MAX_BATCH_RECORDS // _RECORDS_PER_STATE_STORE,
    )
    return {
        # Every batch commits every state store, and the session's partition count may be sized for the whole log.
        "spark.sql.shuffle.partitions": str(
            min(shuffle_partitions(spark), n_state_stores)
        ),
        # An idle query repeatedly lists the inbox, and this polling must not take cores from the other queries.
        "spark.sql.streaming.pollingDelay": "100ms",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    }


def _coalesce_deliveries(
    samples: DataFrame, max_rows: int, windowing: Windowing
) -> DataFrame:
    """Merge consecutive deliveries into batches of about ``max_rows`` rows, preserving which samples are late.

    The watermark doesn't advance within a batch, so a late sample is deferred to the next one. If only some of its
    windows had closed, it is exploded into one row per window, with the window end in ``only_window``, and only the
    rows for closed windows are deferred.
    """
    delivery_stats = materialize(
        samples.groupBy("delivery").agg(
            count("*").alias("n"), F.max("ingest_time").alias("last")
        )
    )
    block = shiftright("delivery", _DELIVERY_BLOCK_BITS)
    running_counts = with_running_sum(
        delivery_stats, [], "delivery", block, rows=col("n")
    )
    batch_lookup = with_running_max(
        running_counts, [], "delivery", block, latest=col("last")
    ).select(
        "delivery",
        expr(f"rows_before DIV {max_rows:d} AS pool"),
        (col("latest_before") - clock.seconds(windowing.watermark_s)).alias("mark"),
    )
    with_watermarks = samples.join(
        broadcast_if_fits(materialize(batch_lookup)), "delivery"
    )

    hop = clock.seconds(windowing.hop_s)
    pane_start = clock.floor_time("ingest_time", windowing.hop_s)
    first_end = pane_start + hop
    last_end = pane_start + clock.seconds(windowing.size_s)
    is_behind_watermark = col("ingest_time") < col("mark")
    is_partly_late = (
        is_behind_watermark & (first_end <= col("mark")) & (col("mark") < last_end)
    )
    window_ends = explode_outer(
        when(
            is_partly_late,
            array(*(first_end + hop * n for n in range(windowing.overlap))),
        )
    )
    is_deferred = is_behind_watermark & (
        coalesce("only_window", last_end) <= col("mark")
    )
    return (
        with_watermarks.withColumn("only_window", window_ends)
        .withColumn("delivery", col("pool") + when(is_deferred, 1).otherwise(0))
        .select(*samples.columns, "only_window")
    )


def _with_delivery(rows: DataFrame, time: Column, max_rows: int) -> DataFrame:
    """Add a ``delivery`` number that increases with ``time`` about every ``max_rows`` rows, on whole-second boundaries.

    Rows with a null time are assigned to the first delivery.
    """
    if rows.count() <= max_rows:
        return rows.withColumn("delivery", lit(0))
    with_second = rows.withColumn("second", clock.epoch_seconds(time))
    hour = floor(col("second") / clock.HOUR_S)
    running_counts = with_running_sum(
        with_second.groupBy("second").count().dropna(),
        [],
        "second",
        hour,
        rows=col("count"),
    )
    delivery_lookup = materialize(
        running_counts.selectExpr("second", f"rows_before DIV {max_rows:d} AS delivery")
    )
    return (
        with_second.join(broadcast_if_fits(delivery_lookup), "second", "left")
        .fillna(0, "delivery")
        .drop("second")
    )


def _find_watermark_boundaries(arrivals: DataFrame, windowing: Windowing) -> list[int]:
    """Return the fewest timestamps (epoch microseconds) at which the watermark must advance to keep late samples late.

    Each boundary is placed as late as a late sample allows, and also covers all subsequent late samples whose missed
    windows have closed by then. A window closes between any two boundaries, so there is at most one per hop.
    """
    hop, size, delay = map(
        clock.seconds, (windowing.hop_s, windowing.size_s, windowing.watermark_s)
    )
    pane_start = clock.floor_time("ingest_time", windowing.hop_s)
    last_missed_end = least(
        clock.floor_time(col("latest_before") - delay, windowing.hop_s),
        pane_start + size,
    )
    intervals = (
        arrivals.filter(col("latest_before") >= pane_start + hop + delay)
        .groupBy(clock.epoch_micros(last_missed_end + delay).alias("closing"))
        .agg(clock.epoch_micros(F.min("latest_before")).alias("deadline"))
    )
    boundaries = []
    for close_time, deadline in intervals.orderBy("deadline").toLocalIterator():
        if not boundaries or boundaries[-1] < close_time:
            boundaries.append(deadline)
    return boundaries


def _split_deliveries_at(rows: DataFrame, time: Column, cuts: list[int]) -> DataFrame:
    """Increment each row's ``delivery`` by the number of boundaries in ``cuts`` before its ``time``.

    No two boundaries may fall in the same second.
    """
    with_second = rows.withColumn("second", clock.floor_time(time, 1))
    boundaries = rows.sparkSession.createDataFrame(
        pa.table({"cut": pa.array(cuts, pa.int64())})
    )
    boundaries = boundaries.withColumn(
        "second", clock.floor_time(clock.from_epoch_micros("cut"), 1)
    )
    seconds = with_second.select("second").distinct().join(boundaries, "second", "left")
    running_counts = with_running_sum(
        seconds,
        [],
        "second",
        clock.time_block("second"),
        cuts=isnotnull("cut").cast("int"),
    )
    n_prior_boundaries = col("cuts_before") + when(
        clock.epoch_micros(time) > col("cut"), 1
    ).otherwise(0)
    joined = with_second.join(
        broadcast_if_fits(
            materialize(running_counts.select("second", "cut", "cuts_before"))
        ),
        "second",
    )
    return joined.withColumn("delivery", col("delivery") + n_prior_boundaries).select(
        rows.columns
    )


def _create_inbox(spark: SparkSession, workspace: str) -> Folder:
    return (Folder(spark, workspace) / "inbox").create()


def _publish_deliveries(rows: DataFrame, workspace: str) -> Iterator[tuple[int, str]]:
    """Publish deliveries to the inbox in ascending order, yielding the delivery number and inbox path after each."""
    spark = rows.sparkSession
    staging = Folder(spark, workspace) / "waiting"
    inbox = _create_inbox(spark, workspace)
    # Keeping a file writer open for each delivery avoids sorting the rows by delivery first.
    with overriding(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    ):
        rows.write.options(**_DELIVERY_WRITE_OPTIONS).partitionBy("delivery").parquet(
            str(staging)
        )
    for delivery_id in sorted(
        int(name.partition("=")[2])
        for name in staging.names()
        if name.startswith("delivery=")
    ):
        (staging / f"delivery={delivery_id}").move_to(inbox / str(delivery_id))
        yield delivery_id, str(inbox)
