"""Queries that maintain the analysis store and serve dashboards from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.jobs import store as jobs
from ictalwatch.jobs.dashboards import shift_dashboards
from ictalwatch.jobs.messages import score_log
from ictalwatch.operators import dashboards, scores
from ictalwatch.plans.workspace import Workspace
from ictalwatch.sinks.store import FolderStore, open_store


def read_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored score history."""
    return Workspace(spark, data_dir).table("eeg_analysis")


def load_analysis_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a new day-partitioned store, and return the store's totals per day and subject."""
    workspace = Workspace(spark, data_dir)
    return jobs.load_store(
        spark,
        workspace.table("eeg_analysis"),
        workspace.output("store"),
        workspace.output("refused"),
    )


def compact_analysis_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates left by replayed batches, then write and return the compacted store."""
    workspace = Workspace(spark, data_dir)
    return jobs.compact_store(
        spark,
        workspace.table("eeg_analysis"),
        workspace.output("store"),
        workspace.output("without_window"),
    )


def merge_backfill_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rescored message log into the compacted history, and return the store with each row's merge outcome."""
    workspace = Workspace(spark, data_dir)
    FolderStore(spark, workspace.output("store")).replace(
        scores.deduplicate_windows(workspace.table("eeg_analysis"))
    )
    return jobs.merge_into_store(
        spark,
        score_log(spark, workspace.path("eeg_messages")),
        workspace.output("store"),
    )


def channel_time_range(
    spark: SparkSession,
    data_dir: str,
    channel: str = "CZ-PZ",
    start: datetime = datetime(2024, 3, 28),
    end: datetime = datetime(2024, 3, 29),
    store: str | None = None,
) -> DataFrame:
    """Read one channel for all subjects over a time range from an existing store, pruning partitions by day."""
    workspace = Workspace(spark, data_dir)
    return dashboards.get_channel_rows(
        open_store(spark, store or workspace.path("eeg_analysis")).between(start, end),
        channel,
    )


def serve_shift_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each observer's dashboard: a shift summary and the latest state per channel of the monitored subject."""
    workspace = Workspace(spark, data_dir)
    return shift_dashboards(
        spark, workspace.path("eeg_analysis"), workspace.table("observer_shifts")
    )


def subject_recent_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's last two minutes of rows across all channels."""
    return dashboards.get_recent_rows(read_analysis(spark, data_dir))


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three stored rows of each series."""
    return dashboards.get_latest_rows(read_analysis(spark, data_dir))


def top_abnormal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's ten most abnormal windows."""
    return dashboards.get_top_windows(read_analysis(spark, data_dir))


def dashboard_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the indicator per series and minute, for plotting."""
    return dashboards.minute_rollup(read_analysis(spark, data_dir))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored windows that meet the completeness threshold, per series and day."""
    return dashboards.daily_completeness(read_analysis(spark, data_dir))


def indicator_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score percentiles per channel, as a guide for setting thresholds."""
    return dashboards.score_percentiles(read_analysis(spark, data_dir))


def daily_monitored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects and series monitored each day and over the trailing week, for capacity planning."""
    return dashboards.monitored_counts(read_analysis(spark, data_dir))
