"""Queries that generate alerts from stored scores, group them, and evaluate them against annotated seizures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.jobs.notifications import notify_observers
from ictalwatch.operators import (
    alerts,
    correlation,
    evaluation,
    observers,
    regions,
    rules,
    trends,
)
from ictalwatch.plans.store import read_analysis
from ictalwatch.plans.workspace import Workspace
from ictalwatch.settings import ALERT_THRESHOLD


def threshold_alerts(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the stored windows whose indicator exceeds the threshold."""
    return alerts.threshold_alerts(read_analysis(spark, data_dir), threshold)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each series' consecutive alerts into episodes, so that each event is reported once."""
    return alerts.merge_alerts_into_episodes(threshold_alerts(spark, data_dir))


def multi_channel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect potential seizures: periods in which at least three of a subject's channels alert simultaneously."""
    return alerts.detect_multi_channel_events(threshold_alerts(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each episode to the observers on duty for its subject during the episode, and return the outbox."""
    workspace = Workspace(spark, data_dir)
    analysis = workspace.table("eeg_analysis")
    shifts = workspace.table("observer_shifts")
    return notify_observers(
        spark,
        analysis,
        shifts,
        workspace.output("outbox"),
        workspace.output("uncovered"),
    )


def unwatched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a subject was monitored with no observer on duty, and the alerts raised during them."""
    workspace = Workspace(spark, data_dir)
    return observers.unwatched_periods(
        workspace.table("eeg_analysis"), workspace.table("observer_shifts")
    )


def alert_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each alert rule is disabled, covers no data, never fires or is redundant with another rule."""
    workspace = Workspace(spark, data_dir)
    return rules.audit_rules(
        workspace.table("eeg_analysis"), workspace.table("alert_rules")
    )


def seizure_spread_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts by their spread across adjacent electrodes and over time, and identify each group's origin."""
    return regions.assign_spread_regions(
        threshold_alerts(spark, data_dir), Workspace(spark, data_dir).montage()
    )


def score_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a series had no score, distinguishing lead outages from subject-wide ones."""
    return trends.find_score_outages(read_analysis(spark, data_dir))


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the windows that score well above their series' recent baseline, regardless of the fixed threshold."""
    return trends.baseline_deviation(read_analysis(spark, data_dir))


def channel_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of abnormality scores between each subject's channels."""
    return correlation.channel_correlation(read_analysis(spark, data_dir))


def seizure_detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each annotated seizure was detected, the first channel to alert, and the detection latency."""
    workspace = Workspace(spark, data_dir)
    return evaluation.detection_latency(
        workspace.table("eeg_analysis"), workspace.table("seizure_notes")
    )


def false_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's false seizure detections per monitored hour."""
    workspace = Workspace(spark, data_dir)
    return evaluation.false_alarm_rate(
        workspace.table("eeg_analysis"), workspace.table("seizure_notes")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between missed seizures and false alerts at thresholds from 0 to 1."""
    workspace = Workspace(spark, data_dir)
    return evaluation.threshold_sweep(
        workspace.table("eeg_analysis"), workspace.table("seizure_notes")
    )
