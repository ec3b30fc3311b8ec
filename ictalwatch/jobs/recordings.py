"""Batch jobs for stored recordings. A ``source`` is a directory of files or a Parquet table containing them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_add, when, xxhash64

from ictalwatch.functions import clock
from ictalwatch.operators import catalog, edf, frames, messages, signal_csv, tapes
from ictalwatch.operators.catalog import filter_tape_files
from ictalwatch.operators.layout import broadcast_if_fits, repartition_small_scan
from ictalwatch.schemas import PIECE_KEY, SERIES, TAPE_KEY
from ictalwatch.session import materialize, overriding, new_scratch_path
from ictalwatch.settings import STANDARD_MONTAGE, WINDOWING, Windowing
from ictalwatch.sinks.quarantine import line_quarantine
from ictalwatch.sinks.signal_csv import write_tapes
from ictalwatch.sinks.tables import Table, by_day, save
from ictalwatch.sinks.topic import open_target
from ictalwatch.sources.recordings import read_recordings

# Caps the size of Arrow batches sent to Python, regardless of how many chunks a task processes.
_DECODE_BATCH_BYTES = 2 << 20


def decode_recordings(
    spark: SparkSession, source: str, target: str, reports: str
) -> DataFrame:
    """Write the samples of all readable EDF files to ``target``, and list the others in ``reports/unreadable``."""
    files = edf.inspect_headers(read_recordings(spark, source, "edf"))
    save(
        edf.build_validation_report(files).filter("status != 'ok'"),
        f"{reports}/unreadable",
    )
    with overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_DECODE_BATCH_BYTES)}
    ):
        return save(
            edf.samples(
                repartition_small_scan(edf.cut(edf.filter_readable(files)), *PIECE_KEY)
            ),
            target,
        )


def export_recordings(
    spark: SparkSession, source: str, target: str, requests: DataFrame, reports: str
) -> DataFrame:
    """Write each requested EDF recording as a signal CSV file under ``target``, overwriting any previous export.

    Returns the export status of each file, which is also written to ``reports/files``. Rejected requests are written
    to ``reports/refused``.
    """
    files = repartition_small_scan(read_recordings(spark, source, "edf"), "file_path")
    exports = tapes.plan_exports(edf.inspect_headers(files), requests)
    export_results = save(write_tapes(exports, target), f"{reports}/files")
    save(tapes.find_rejected_requests(export_results, requests), f"{reports}/refused")
    return export_results


def score_recordings(
    spark: SparkSession,
    source: str,
    store: str,
    requests: DataFrame,
    replays: DataFrame,
    reports: str,
    montage: Sequence[str] = STANDARD_MONTAGE,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Score every replay of the requested EDF recordings and write the scores to ``store``.

    The result matches exporting and then replaying the recordings. ``reports/refused`` lists the requested tapes that
    can't be exported or have an incomplete montage. ``reports/beyond_calendar`` lists the replay, path and line of
    each frame whose timestamp overflows.
    """
    files = edf.inspect_headers(read_recordings(spark, source, "edf"))
    exports = tapes.require_full_montage(tapes.plan_exports(files, requests))
    exports = exports.withColumn(
        "runs_far",
        col("n_records") * col("record_seconds") >= signal_csv.EXTREME_OFFSET_S,
    )
    headers = materialize(
        exports.select("file_path", "status", "edf_status", "runs_far")
    )
    save(tapes.find_rejected_requests(headers, requests), f"{reports}/refused")

    def extract_replay_frames(
        selected_exports: DataFrame, *extra_columns: str
    ) -> DataFrame:
        chunks = edf.cut(selected_exports.filter("status = 'exported'"))
        return tapes.extract_export_frames(
            frames.distribute_pieces_by_replay(chunks, replays),
            [*frames.REPLAY_COLUMNS, *extra_columns],
        )

    if not headers.filter("runs_far").isEmpty():
        overflow_frames = frames.with_instrument_time(
            extract_replay_frames(exports.filter("runs_far"), "file_path")
        ).filter("time_us IS NULL")
        report = Table(
            spark,
            f"{reports}/beyond_calendar",
            "replay_id BIGINT, file_path STRING, line_no BIGINT",
        )
        report.append_missing(overflow_frames)
    scores = frames.score_replays(extract_replay_frames(exports), montage, windowing)
    return save(
        scores, store, by_day("instr_time", "instr_date"), sort=(*SERIES, "instr_time")
    )


def reconcile_archive(
    spark: SparkSession,
    edf_source: str,
    csv_source: str,
    requests: DataFrame,
    replays: DataFrame,
    reports: str,
    subject: str | None = None,
) -> DataFrame:
    """Report the stage each tape has reached between upload and replay. See ``catalog.reconcile``.

    ``reports/strays`` lists the files that match no tape. If ``subject`` is given, only its directories are read.
    """
    if subject is not None:
        requests, replays = (
            df.filter(col("subject_id") == subject) for df in (requests, replays)
        )
    inspected_files = edf.inspect_headers(
        read_recordings(spark, edf_source, "edf", subject)
    )
    edf_files = tapes.count_frames(
        tapes.require_full_montage(tapes.plan_exports(inspected_files, requests))
    )
    chunks = repartition_small_scan(
        signal_csv.split_into_pieces(
            read_recordings(spark, csv_source, "csv", subject)
        ),
        *PIECE_KEY,
    )
    csv_files = materialize(
        catalog.with_tape_key(
            signal_csv.audit_files(chunks).select("file_path", "n_frames"), "csv"
        )
    )

    unmatched_edf, unmatched_csv = (
        files.filter("subject_id IS NULL").select(
            lit(file_format).alias("source"), "file_path"
        )
        for file_format, files in (("edf", edf_files), ("csv", csv_files))
    )
    save(unmatched_edf.union(unmatched_csv), f"{reports}/strays")
    edf_tapes, csv_tapes = (
        files.filter("subject_id IS NOT NULL") for files in (edf_files, csv_files)
    )
    return catalog.reconcile(edf_tapes, csv_tapes, requests, replays)


def _read_csv_chunks(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_scan(
        signal_csv.split_into_pieces(
            filter_tape_files(read_recordings(spark, source, "csv"), "csv")
        ),
        *PIECE_KEY,
    )


def audit_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Return one audit row per signal CSV file. See ``signal_csv.audit_files``."""
    return signal_csv.audit_files(_read_csv_chunks(spark, source))


def schedule_replays(
    spark: SparkSession, source: str, start: datetime, target: str, reports: str
) -> DataFrame:
    """Write a replay schedule that plays each subject's signal CSV files consecutively, beginning at ``start``.

    Replay ids depend only on the file and ``start``, so scheduling and publishing are idempotent.
    ``reports/irregular`` lists zero-duration tapes and tapes whose start time overflows (``beyond_calendar``). Only
    the latter are excluded from the schedule.
    """
    started_at = clock.from_epoch_micros(
        try_add(clock.epoch_micros(clock.timestamp_literal(start)), "offset_us")
    )
    schedule = catalog.compute_tape_offsets(audit_csv_files(spark, source)).withColumn(
        "started_at", started_at
    )
    status = when(col("started_at").isNull(), "beyond_calendar").otherwise(
        col("status")
    )
    save(
        schedule.select("file_path", status.alias("status")).filter("status != 'ok'"),
        f"{reports}/irregular",
    )
    replay_id = xxhash64("file_path", clock.timestamp_literal(start)).alias("replay_id")
    return save(
        schedule.filter("started_at IS NOT NULL").select(
            replay_id, *TAPE_KEY, "started_at"
        ),
        target,
    )


def load_frames(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Load the frames of all signal CSV files as a wide table, writing malformed lines to ``quarantine``."""
    chunks = _read_csv_chunks(spark, source)
    line_quarantine(spark, quarantine).append_missing(
        signal_csv.find_malformed_lines(chunks)
    )
    return signal_csv.parse_wide_frames(chunks)


def publish_tapes(
    spark: SparkSession,
    source: str,
    target: str,
    replays: DataFrame,
    reports: str,
    subject: str | None = None,
    montage: Sequence[str] = STANDARD_MONTAGE,
    replays_per_shipment: int = 10_000,
) -> None:
    """Publish signal CSV replays as sample messages to ``target`` (a topic or directory), without rate limiting.

    Messages for each key are ordered by file path, replay and line. Replays are published in batches, each recorded
    in a ledger, so a rerun republishes at most one batch. Lines that can't be replayed go to ``reports/quarantine``.
    """
    files = filter_tape_files(read_recordings(spark, source, "csv", subject), "csv")
    unreplayable_lines = frames.find_unreplayable_lines(
        signal_csv.split_into_pieces(files), replays
    )
    line_quarantine(spark, f"{reports}/quarantine").append_missing(unreplayable_lines)

    sink = open_target(spark, target, ledger=f"{reports}/published")
    unpublished_replays = replays.join(
        sink.published_replays(), "replay_id", "left_anti"
    )
    pending_replays = materialize(
        files.select("file_path", *TAPE_KEY).join(unpublished_replays, list(TAPE_KEY))
    )
    for batch_files, batch_replays in _iter_export_batches(
        files, pending_replays, replays_per_shipment
    ):
        # Sort at the file level; exploding into lines and channels afterwards preserves the order.
        sorted_chunks = signal_csv.split_into_pieces(
            frames.sort_tapes_for_replay(batch_files, batch_replays)
        )
        timestamped_frames = frames.with_instrument_time(
            signal_csv.parse_frames(
                sorted_chunks, ["file_path", *frames.REPLAY_COLUMNS]
            )
        )
        sink.publish(
            messages.encode(timestamped_frames.filter("time_us IS NOT NULL"), montage),
            batch_replays,
        )


def _iter_export_batches(
    files: DataFrame, replays: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``(files, replays)`` per batch. Multiple batches are staged in separate partitions to avoid full scans."""
    if replays.count() <= batch_size:
        yield files, replays
        return
    spark = files.sparkSession
    batch_assignments = materialize(catalog.assign_export_batches(replays, batch_size))
    staging_path = new_scratch_path(spark, "shipments")
    files.join(broadcast_if_fits(batch_assignments), "file_path").write.partitionBy(
        "shipment"
    ).parquet(staging_path)
    for (batch_id,) in sorted(
        batch_assignments.select("shipment").distinct().collect()
    ):
        batch_files = spark.read.parquet(f"{staging_path}/shipment={batch_id}")
        yield batch_files, replays.join(batch_files, "file_path", "left_semi")
