"""Queries that fit thresholds, calibrations and models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.learning import baselines, calibration, clusters, detectors, thresholds
from ictalwatch.plans.segments import read_segments
from ictalwatch.plans.store import read_analysis
from ictalwatch.plans.workspace import Workspace
from ictalwatch.sinks.tables import save

TRAINING_CUTOFF = datetime(2024, 3, 22)


def learn_subject_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the best threshold for each subject from annotated seizures, and write the thresholds as a table."""
    workspace = Workspace(spark, data_dir)
    subject_thresholds = thresholds.fit_subject_thresholds(
        workspace.table("eeg_analysis"), workspace.table("seizure_notes")
    )
    return save(subject_thresholds, workspace.output("thresholds"))


def resting_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' resting baseline and threshold without labels."""
    return baselines.compute_resting_baselines(read_analysis(spark, data_dir))


def indicator_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-channel calibration curve that maps the indicator to a seizure probability."""
    workspace = Workspace(spark, data_dir)
    return calibration.calibrate_channels(
        workspace.table("eeg_analysis"), workspace.table("seizure_notes")
    )


def segment_seizure_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a seizure-versus-normal segment classifier, then score the segments after the cutoff."""
    model_path = Workspace(spark, data_dir).output("model")
    return detectors.classify_segments(
        read_segments(spark, data_dir), cutoff, model_path
    )


def moment_seizure_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a detector that combines all of a subject's channels, then score the data after the cutoff."""
    workspace = Workspace(spark, data_dir)
    analysis = workspace.table("eeg_analysis")
    notes = workspace.table("seizure_notes")
    return detectors.classify_moments(
        analysis, notes, cutoff, workspace.output("model")
    )


def segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the segments to four clusters by spectral shape, and write the cluster means as a table."""
    assignments, cluster_means = clusters.cluster_segments(
        read_segments(spark, data_dir)
    )
    save(cluster_means, Workspace(spark, data_dir).output("cluster_means"))
    return assignments
