"""Queries on stored EDF and signal CSV recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.jobs import recordings as jobs
from ictalwatch.operators import catalog, edf, frames, messages, signal_csv, tapes
from ictalwatch.plans.workspace import Workspace
from ictalwatch.schemas import SERIES
from ictalwatch.sinks.topic import LogFolder
from ictalwatch.sources.recordings import read_recordings


def recording_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each subject's recordings in playback order, with their sizes and replays."""
    workspace = Workspace(spark, data_dir)
    return catalog.build_recording_catalog(
        workspace.table("edf_files"),
        workspace.table("csv_files"),
        workspace.table("tape_replays"),
    )


def reconcile_recording_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tape's files, requests and replays, and report where it stalled between upload and replay."""
    workspace = Workspace(spark, data_dir)
    sources = workspace.path("edf_files"), workspace.path("csv_files")
    requests_df = workspace.table("export_requests")
    replays_df = workspace.table("tape_replays")
    return jobs.reconcile_archive(
        spark, *sources, requests_df, replays_df, workspace.output("reports")
    )


def edf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each EDF file, and report the failure reason if it is unreadable."""
    return edf.build_validation_report(
        edf.inspect_headers(Workspace(spark, data_dir).table("edf_files"))
    )


def edf_signal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the signals of all readable EDF files, with their labels, sample rates, lengths and ranges."""
    return edf.build_signal_catalog(
        edf.inspect_headers(Workspace(spark, data_dir).table("edf_files"))
    )


def edf_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all readable EDF files into one long-format table of samples in physical units."""
    workspace = Workspace(spark, data_dir)
    return jobs.decode_recordings(
        spark,
        workspace.path("edf_files"),
        workspace.output("samples"),
        workspace.output("reports"),
    )


def montage_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested tape's selected signals, renumbered, uniquely named and compared with the montage."""
    workspace = Workspace(spark, data_dir)
    exports_df = tapes.plan_exports(
        edf.inspect_headers(workspace.table("edf_files")),
        workspace.table("export_requests"),
    )
    return tapes.compare_signals_to_montage(exports_df, workspace.montage())


def infer_tape_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each recording's tape type from its header, and check it against the manually entered request."""
    workspace = Workspace(spark, data_dir)
    inspected_df = edf.inspect_headers(workspace.table("edf_files"))
    return tapes.infer_tape_types(
        inspected_df, workspace.table("export_requests"), workspace.montage()
    )


def export_recordings_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every requested recording as a signal CSV file, and return the exported lines."""
    workspace = Workspace(spark, data_dir)
    target = workspace.output("csv")
    requests_df = workspace.table("export_requests")
    jobs.export_recordings(
        spark,
        workspace.path("edf_files"),
        target,
        requests_df,
        workspace.output("reports"),
    )
    exported_df = read_recordings(spark, target, "csv").withColumnRenamed(
        "file_path", "csv_path"
    )
    return signal_csv.explode_lines(
        signal_csv.split_into_pieces(exported_df), ["csv_path"]
    )


def recordings_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise, replay, window and score the archived EDF recordings."""
    workspace = Workspace(spark, data_dir)
    return jobs.score_recordings(
        spark,
        workspace.path("edf_files"),
        workspace.output("scores"),
        workspace.table("export_requests"),
        workspace.table("tape_replays"),
        workspace.output("reports"),
        workspace.montage(),
    )


def csv_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signal CSV files into a typed wide table, quarantining malformed lines."""
    workspace = Workspace(spark, data_dir)
    return jobs.load_frames(
        spark, workspace.path("csv_files"), workspace.output("quarantine")
    )


def _read_replayed_frames(workspace: Workspace) -> DataFrame:
    pieces_df = signal_csv.split_into_pieces(
        catalog.filter_tape_files(workspace.table("csv_files"), "csv")
    )
    replayed_df = frames.distribute_pieces_by_replay(
        pieces_df, workspace.table("tape_replays")
    )
    return frames.with_instrument_time(
        signal_csv.parse_frames(replayed_df, frames.REPLAY_COLUMNS)
    )


def csv_long_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each replay of the signal CSV files into samples with montage channel names and absolute timestamps."""
    workspace = Workspace(spark, data_dir)
    samples_df = frames.frames_to_samples(
        _read_replayed_frames(workspace), workspace.montage()
    )
    return samples_df.select("replay_id", "line_no", *SERIES, "instr_time", "voltage")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each signal CSV file for malformed lines, an invalid time axis and header/column mismatches."""
    return jobs.audit_csv_files(spark, Workspace(spark, data_dir).path("csv_files"))


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal CSV file's start offset when a subject's tapes are replayed as one continuous session."""
    return catalog.compute_tape_offsets(csv_file_audit(spark, data_dir))


def publish_csv_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every replay of the signal CSV files as sample messages, and return the messages as text."""
    workspace = Workspace(spark, data_dir)
    target = workspace.output("log")
    replays_df = workspace.table("tape_replays")
    jobs.publish_tapes(
        spark,
        workspace.path("csv_files"),
        target,
        replays_df,
        workspace.output("reports"),
        None,
        workspace.montage(),
    )
    published_df = LogFolder(spark, target).table.read()
    cast_exprs = ("string(msg_key) AS msg_key", "string(msg_value) AS msg_value")
    return published_df.selectExpr(
        "replay_id", "line_no", "channel", "topic", *cast_exprs
    )


def publish_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each replay without publishing, to find messages that consumers would reject or misread."""
    workspace = Workspace(spark, data_dir)
    return messages.round_trip(
        messages.encode(_read_replayed_frames(workspace), workspace.montage())
    )
