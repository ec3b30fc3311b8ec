"""Queries on the broker's log of sample messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.jobs import messages as jobs
from ictalwatch.operators import frames, hum, lateness, log_health, messages, windows
from ictalwatch.plans.workspace import Workspace
from ictalwatch.schemas import RECORD_KEY


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("eeg_messages")


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(_read_records(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid log records into typed samples."""
    return _read_samples(spark, data_dir).drop("time_us")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that can't be decoded, and return each with its rejection reason."""
    workspace = Workspace(spark, data_dir)
    quarantined_df = jobs.quarantine_invalid_records(
        spark, workspace.path("eeg_messages"), workspace.output("quarantine")
    )
    return quarantined_df.selectExpr(
        *RECORD_KEY, "broker_time", "reason", "length(msg_value) AS value_bytes"
    )


def samples_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot single-sample messages into frames, so that a session can be viewed like a recording."""
    return frames.from_samples(
        _read_samples(spark, data_dir), Workspace(spark, data_dir).montage()
    )


def window_ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows of each series, with voltages sorted by time."""
    return windows.extract_ordered_voltages(
        windows.build_sliding_windows(_read_samples(spark, data_dir))
    )


def window_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each window for a flat signal, clipping and excessive duplicate samples."""
    return windows.compute_signal_quality(_read_samples(spark, data_dir))


def backfill_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store by scoring the full log in batch. The scores match those of the streaming job."""
    workspace = Workspace(spark, data_dir)
    return jobs.backfill(
        spark,
        workspace.path("eeg_messages"),
        workspace.output("store"),
        workspace.output("quarantine"),
    )


def instrument_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated samples by instrument time, so that stalls and retries don't affect the result."""
    return windows.score_on_instrument_time(_read_samples(spark, data_dir))


def mains_hum_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete window with and without mains hum, and flag alerts that the hum caused or masked."""
    return hum.score_without_hum(
        windows.build_sliding_windows(_read_samples(spark, data_dir))
    )


def alert_evidence_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw signal for each run of consecutive alerts, for clinical review."""
    workspace = Workspace(spark, data_dir)
    return jobs.cut_evidence_clips(
        spark, workspace.path("eeg_messages"), workspace.output("clips")
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that arrived behind their partition's watermark, and count the windows each one missed."""
    return lateness.find_late_records(_read_records(spark, data_dir))


def watermark_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, valid or not, that are late within their partition at watermark delays of 0 to 64 seconds."""
    return lateness.watermark_sweep(_read_records(spark, data_dir))


def late_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the windows affected by late samples with and without those samples, and flag missed alerts."""
    return lateness.compute_score_drift(_read_records(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series where samples are missing."""
    return log_health.signal_gaps(_read_samples(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between instrument time and ingest time per subject and five-second interval."""
    return log_health.build_lag_report(_read_samples(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingest lag percentiles per subject, to check whether the watermark delay is long enough."""
    return log_health.compute_lag_percentiles(_read_samples(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic throughput and partition skew per minute."""
    return log_health.compute_throughput(_read_records(spark, data_dir))


def heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: series that account for at least one percent of all samples."""
    return log_health.find_heavy_hitters(_read_samples(spark, data_dir))
