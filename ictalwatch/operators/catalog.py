"""Catalog of recordings and their replay order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from ictalwatch.operators.sequences import with_running_sum
from ictalwatch.schemas import TAPE_KEY
from ictalwatch.session import materialize
from ictalwatch.settings import SAMPLE_RATE_HZ


def with_tape_key(files: DataFrame, file_format: str) -> DataFrame:
    """Add ``subject_id`` and ``tape``, parsed from a path ``S/S_T.<format>``. Both are null for any other path."""
    pattern = rf"\A([A-Za-z0-9]+)/\1_([A-Za-z0-9]+)\.{file_format}\z"
    return files.selectExpr(
        "*",
        f"nullif(regexp_extract(file_path, r'{pattern}', 1), '') AS subject_id",
        f"nullif(regexp_extract(file_path, r'{pattern}', 2), '') AS tape",
    )


def filter_tape_files(files: DataFrame, file_format: str) -> DataFrame:
    """Keep the files whose path identifies a subject and a tape."""
    return with_tape_key(files, file_format).filter("subject_id IS NOT NULL")


def build_recording_catalog(
    edf_files: DataFrame, csv_files: DataFrame, replays: DataFrame
) -> DataFrame:
    """Return one row per recording, with replay statistics and its ``play_order`` within its subject and format."""

    def list_files(files: DataFrame, file_format: str) -> DataFrame:
        return filter_tape_files(files, file_format).selectExpr(
            "file_path",
            *TAPE_KEY,
            f"'{file_format}' AS file_format",
            "bigint(octet_length(content)) AS n_bytes",
        )

    files = list_files(edf_files, "edf").union(list_files(csv_files, "csv"))
    numbered = _with_running_sum_by_path(
        files, ["subject_id", "file_format"], files=lit(1)
    )
    replay_stats = replays.groupBy(*TAPE_KEY).agg(
        count("*").alias("n"), F.max("started_at").alias("last_started_at")
    )
    return numbered.join(replay_stats, list(TAPE_KEY), "left").selectExpr(
        "file_path",
        *TAPE_KEY,
        "file_format",
        "int(files_before + 1) AS play_order",
        "n_bytes",
        "coalesce(n, 0) AS n_replays",
        "last_started_at",
    )


def compute_tape_offsets(audits: DataFrame) -> DataFrame:
    """Compute start offsets for replaying each subject's tapes back to back, from ``signal_csv.audit_files`` output.

    A tape lasts ``length_us``, until one sample period after its last frame, and starts ``offset_us`` after the
    subject's first tape. Every tape gets a row. Its ``status`` is ``ok`` or the reason its length is zero:
    ``no_frames``, ``negative_clock`` or ``clock_overflow``. A tape whose offset overflows the timestamp range gets
    ``beyond_calendar`` and a null offset.
    """
    raw_length_us = (
        f"try_cast(rint((last_time_s + 1 / {SAMPLE_RATE_HZ}) * 1e6) AS BIGINT)"
    )
    lengths = with_tape_key(audits, "csv").selectExpr(
        "file_path",
        *TAPE_KEY,
        f"IF(last_time_s >= 0, coalesce({raw_length_us}, 0), 0) AS length_us",
        f"""CASE WHEN n_frames = 0 THEN 'no_frames' WHEN last_time_s < 0 THEN 'negative_clock'
            WHEN {raw_length_us} IS NULL THEN 'clock_overflow' ELSE 'ok' END AS status""",
    )
    cumulative = _with_running_sum_by_path(
        lengths, ["subject_id"], length=col("length_us").cast("decimal(28, 0)")
    )
    return cumulative.withColumn(
        "offset_us", col("length_before").try_cast("bigint")
    ).selectExpr(
        "file_path",
        *TAPE_KEY,
        "offset_us",
        "length_us",
        "IF(offset_us IS NULL, 'beyond_calendar', status) AS status",
    )


def assign_export_batches(replays: DataFrame, replays_per_batch: int) -> DataFrame:
    """Assign each replayed ``file_path`` a batch number (``shipment``) that is non-decreasing in replay order."""
    cumulative = _with_running_sum_by_path(
        replays.groupBy("file_path").count(), [], replays=col("count")
    )
    return cumulative.selectExpr(
        "file_path", f"replays_before DIV {replays_per_batch:d} AS shipment"
    )


def reconcile(
    edf_tapes: DataFrame, csv_tapes: DataFrame, requests: DataFrame, replays: DataFrame
) -> DataFrame:
    """Return one row per tape found in any of the four inputs, with its pipeline ``status``.

    Both tape inputs need ``n_frames``, and EDF tapes also need ``edf_status``. The status is the first match among
    ``no_file``, ``not_requested`` (only a readable EDF file exists), ``unplayable``, ``not_replayed`` and ``replayed``.
    """
    sources = [
        edf_tapes.selectExpr(*TAPE_KEY, "edf_status", "n_frames AS edf_frames"),
        csv_tapes.selectExpr(*TAPE_KEY, "n_frames AS csv_frames"),
        requests.selectExpr(*TAPE_KEY, "true AS request"),
        replays.selectExpr(*TAPE_KEY, "true AS replay"),
    ]
    status_sql = """CASE
        WHEN NOT has_edf AND NOT has_csv THEN 'no_file'
        WHEN NOT has_csv AND edf_status = 'ok' AND n_requests = 0 THEN 'not_requested'
        WHEN n_frames = 0 THEN 'unplayable'
        WHEN n_replays = 0 THEN 'not_replayed'
        ELSE 'replayed' END"""
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy(*TAPE_KEY)
        .agg(
            expr("count(edf_status) > 0 AS has_edf"),
            expr("count(csv_frames) > 0 AS has_csv"),
            expr("count(request) AS n_requests"),
            expr("count(replay) AS n_replays"),
            expr("coalesce(sum(csv_frames), sum(edf_frames), 0) AS n_frames"),
            expr("max(edf_status) AS edf_status"),
        )
        .withColumn("status", expr(status_sql))
        .drop("edf_status")
    )


def _with_running_sum_by_path(
    df: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Apply ``with_running_sum`` in path order, using evenly sized range partitions as blocks.

    The input is materialized twice: first so that computing the range bounds doesn't re-read the recordings, then
    because the bounds are sampled and must be identical in both passes of the sum.
    """
    partitioned = (
        materialize(df)
        .repartitionByRange("file_path")
        .withColumn("path_range", spark_partition_id())
    )
    return with_running_sum(
        materialize(partitioned), keys, "file_path", col("path_range"), **values
    )
