"""Queries that run a streaming job until it has processed all available input, and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ictalwatch.plans.workspace import Workspace
from ictalwatch.sinks.store import FolderStore
from ictalwatch.streaming import followers, replay, scoring, signal, uploads
from ictalwatch.streaming.runner import Run, await_all


def stream_indicator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every series of the message stream on sliding windows, and append the closed windows to a store."""
    workspace = Workspace(spark, data_dir)
    source = workspace.path("eeg_messages")
    target = workspace.output("store")
    replay.score_backlog(
        spark,
        source,
        target,
        workspace.output("quarantine"),
        workspace.output("replay"),
    )
    return FolderStore(spark, target).read()


def stream_indicator_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the scoring stream while windows are open, without losing samples or writing duplicate windows."""
    workspace = Workspace(spark, data_dir)
    return replay.replay_with_restart(
        workspace.table("eeg_messages"),
        workspace.output("store"),
        workspace.output("replay"),
    )


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream in arrival order, dropping late samples from windows that have already closed."""
    workspace = Workspace(spark, data_dir)
    deliveries = replay.assign_deliveries_by_arrival(workspace.table("eeg_messages"))
    replay.score_deliveries(
        deliveries, workspace.output("store"), workspace.output("replay")
    )
    return FolderStore(spark, workspace.output("store")).read()


def stream_messages_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream and emit one alert per subject and timestamp of potential seizure activity."""
    workspace = Workspace(spark, data_dir)
    store_path = workspace.output("store")
    alerts_path = workspace.output("alerts")
    quarantine_path = workspace.output("quarantine")

    def start_queries(source: str, run: Run) -> list[StreamingQuery]:
        return scoring.start_scoring_with_alerts(
            spark, source, store_path, alerts_path, quarantine_path, run
        )

    sources = replay.in_time_order(
        spark, workspace.path("eeg_messages"), workspace.output("replay")
    )
    replay.run_until_caught_up(
        spark, sources, start_queries, workspace.output("replay")
    )
    return scoring.subject_alert_table(spark, alerts_path).read()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running sample count for each sliding window, including open windows."""
    workspace = Workspace(spark, data_dir)
    await_all(
        signal.start_window_counts(
            spark,
            workspace.path("eeg_messages"),
            workspace.output("counts"),
            workspace.run(),
        )
    )
    return signal.window_count_table(spark, workspace.output("counts")).read()


def stream_monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each subject's samples to report when the signal started and stopped."""
    workspace = Workspace(spark, data_dir)
    await_all(
        signal.start_sessions(
            spark,
            workspace.path("eeg_messages"),
            workspace.output("sessions"),
            workspace.run(),
        )
    )
    return signal.session_table(spark, workspace.output("sessions")).read()


def stream_sample_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an archive of decoded, deduplicated samples."""
    workspace = Workspace(spark, data_dir)
    source = workspace.path("eeg_messages")
    target = workspace.output("archive")
    await_all(
        signal.start_archive(
            spark, source, target, workspace.output("quarantine"), workspace.run()
        )
    )
    return signal.archive_table(spark, target).read()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a deduplicated alert whenever a newly stored score exceeds the threshold of an observer's rule."""
    workspace = Workspace(spark, data_dir)
    source = workspace.path("eeg_analysis")
    target = workspace.output("alerts")
    await_all(
        followers.start_rule_alerts(
            spark, source, workspace.table("alert_rules"), target, workspace.run()
        )
    )
    return followers.rule_alert_table(spark, target).read()


def stream_observer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page the observers on duty when alert rules fire, at most once a minute per observer and subject."""
    workspace = Workspace(spark, data_dir)
    rules_df = workspace.table("alert_rules")
    shifts_df = workspace.table("observer_shifts")
    outbox_path = workspace.output("outbox")
    await_all(
        followers.start_pages(
            spark,
            workspace.path("eeg_analysis"),
            rules_df,
            shifts_df,
            outbox_path,
            workspace.run(),
        )
    )
    return followers.page_outbox(spark, outbox_path).read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-state table with each series' last-seen time and latest score."""
    workspace = Workspace(spark, data_dir)
    await_all(
        followers.start_latest_state(
            spark,
            workspace.path("eeg_analysis"),
            workspace.output("state"),
            workspace.run(),
        )
    )
    return followers.latest_state_table(spark, workspace.output("state")).read()


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly rollup per subject that is unaffected by duplicate batches."""
    workspace = Workspace(spark, data_dir)
    await_all(
        followers.start_hourly_rollup(
            spark,
            workspace.path("eeg_analysis"),
            workspace.output("rollup"),
            workspace.run(),
        )
    )
    return followers.rollup_table(spark, workspace.output("rollup")).read()


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' alert state and record only its transitions."""
    workspace = Workspace(spark, data_dir)
    await_all(
        followers.start_transitions(
            spark,
            workspace.path("eeg_analysis"),
            workspace.output("changes"),
            workspace.run(),
        )
    )
    return followers.transition_table(spark, workspace.output("changes")).read()


def stream_export_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each recording once as it is uploaded, and return the ledger with each file's export status."""
    workspace = Workspace(spark, data_dir)
    source = workspace.path("edf_files")
    requests_df = workspace.table("export_requests")
    ledger_path = workspace.output("ledger")
    await_all(
        uploads.start_export(
            spark,
            source,
            workspace.output("csv"),
            requests_df,
            ledger_path,
            workspace.run(),
        )
    )
    return uploads.export_ledger(spark, ledger_path).read()


def stream_csv_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score signal CSV files as they arrive, and flag each tape's potentially abnormal channels."""
    workspace = Workspace(spark, data_dir)
    source = workspace.path("csv_files")
    target = workspace.output("screening")
    replays_df = workspace.table("tape_replays")
    quarantine_path = workspace.output("quarantine")
    montage = workspace.montage()
    await_all(
        uploads.start_screening(
            spark,
            source,
            target,
            replays_df,
            quarantine_path,
            workspace.run(),
            montage=montage,
        )
    )
    return uploads.screening_table(spark, target).read()
