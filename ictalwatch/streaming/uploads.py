"""Streaming jobs that process uploaded recordings. A ``source`` is a folder of files or a Parquet table of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ictalwatch.operators import edf, frames, signal_csv, tapes
from ictalwatch.operators.catalog import filter_tape_files
from ictalwatch.operators.layout import broadcast_if_fits, repartition_small_scan
from ictalwatch.schemas import TAPE_KEY
from ictalwatch.settings import ALERT_THRESHOLD, STANDARD_MONTAGE, WINDOWING, Windowing
from ictalwatch.sinks.quarantine import line_quarantine
from ictalwatch.sinks.signal_csv import LEDGER_SCHEMA, write_tapes
from ictalwatch.sinks.tables import DEFAULT_BUCKETS, Table, by_hash
from ictalwatch.sources.recordings import stream_recordings, with_empty_files
from ictalwatch.streaming.runner import Run


def export_ledger(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the table in which ``start_export`` records each file's export status."""
    return Table(
        spark, path, LEDGER_SCHEMA, ["file_path"], by_hash("file_path", buckets)
    )


def start_export(
    spark: SparkSession,
    source: str,
    target: str,
    requests: DataFrame,
    ledger: str,
    run: Run,
    buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Export each uploaded EDF file to a CSV file under ``target``, and record its status in ``ledger``.

    A file is added to the ledger only after its CSV file is written, and files in the ledger are never reprocessed.
    """
    table = export_ledger(spark, ledger, buckets)

    def export_batch(batch: DataFrame, _: int) -> None:
        files = with_empty_files(batch, source, "edf")
        processed_paths = (
            table.read_partitions_of(files)
            .select("file_path")
            .join(files, "file_path", "left_semi")
        )
        new_files = repartition_small_scan(files, "file_path").join(
            broadcast_if_fits(processed_paths), "file_path", "left_anti"
        )
        table.append(
            write_tapes(
                tapes.plan_exports(edf.inspect_headers(new_files), requests), target
            )
        )

    return [
        run.start(
            "export",
            stream_recordings(spark, source, "edf", **run.source_options),
            export_batch,
        )
    ]


def screening_table(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the table that ``start_screening`` appends to."""
    schema = (
        "replay_id BIGINT, subject_id STRING, channel STRING, n_windows BIGINT, n_scored BIGINT, n_alerts BIGINT, "
        "peak_indicator FLOAT, peak_window_end TIMESTAMP_NTZ"
    )
    return Table(
        spark,
        path,
        schema,
        ("replay_id", "channel"),
        by_hash("replay_id", buckets),
        rebalance=False,
    )


def start_screening(
    spark: SparkSession,
    source: str,
    target: str,
    replays: DataFrame,
    quarantine: str,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
    montage: Sequence[str] = STANDARD_MONTAGE,
    windowing: Windowing = WINDOWING,
    buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Score each replay of every uploaded signal CSV file, and append one summary per channel to ``target``."""
    table = screening_table(spark, target, buckets)
    quarantine_table = line_quarantine(spark, quarantine)

    def screen_batch(files: DataFrame, _: int) -> None:
        chunks = signal_csv.split_into_pieces(files)
        quarantine_table.append_missing(frames.find_unreplayable_lines(chunks, replays))
        existing_summaries = table.read_partitions_of(
            replays.join(files, list(TAPE_KEY), "left_semi")
        )
        pending_chunks = frames.distribute_pieces_by_replay(
            chunks, replays.join(existing_summaries, "replay_id", "left_anti")
        )
        scores = frames.score_replays(
            signal_csv.parse_frames(pending_chunks, frames.REPLAY_COLUMNS),
            montage,
            windowing,
        )
        # All rows of a replay go to one file, so the table never contains a partially written replay.
        table.append(
            frames.summarise_replay_alerts(scores, threshold).repartition("replay_id")
        )

    uploads = filter_tape_files(
        stream_recordings(spark, source, "csv", **run.source_options), "csv"
    )
    return [run.start("screening", uploads, screen_batch)]
