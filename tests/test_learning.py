"""Compare learned thresholds and calibration curves with reference results, and evaluate models on holdout data."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from ictalwatch import schemas
from ictalwatch.functions import clock
from ictalwatch.learning import calibration, clusters, detectors
from ictalwatch.learning.baselines import compute_resting_baselines
from ictalwatch.plans import learning, segments
from ictalwatch.plans.workspace import Workspace
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    read_rows,
    collect_dicts,
    run_named_query,
    collect_sorted_tuples,
)

CUTOFF = datetime(2024, 3, 22)


def reference_sigma_clip(scores) -> tuple:
    inliers, n_passes = np.array(scores), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
    ).any():
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return (
        len(scores),
        len(inliers),
        n_passes,
        inliers.mean(),
        inliers.std(ddof=1),
        inliers.mean() + 3 * inliers.std(ddof=1),
    )


def newton_error(scores, labels, intercept, slope) -> float:
    """Return the largest absolute coefficient change from one more Newton step."""
    design = np.column_stack([np.ones(len(scores)), scores])
    coefficients = np.array([intercept, slope])
    probabilities = np.exp(-np.logaddexp(0, -design @ coefficients))
    hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(2)
    return np.abs(
        np.linalg.solve(hessian, design.T @ (probabilities - labels) + coefficients)
    ).max()


def roc_auc(labels, probabilities) -> float:
    pairwise_diffs = probabilities[labels][:, None] - probabilities[~labels]
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def assert_accurate(
    rows, label_col: str, base_rate: float, min_auc: float, max_brier_ratio: float
) -> None:
    labels = np.array([row[label_col] for row in rows if row[label_col] is not None])
    probabilities = np.array(
        [row["probability"] for row in rows if row[label_col] is not None]
    )
    assert roc_auc(labels, probabilities) >= min_auc
    assert np.mean((probabilities - labels) ** 2) <= max_brier_ratio * np.mean(
        (base_rate - labels) ** 2
    )


@pytest.fixture(scope="session")
def baselines(data_dir):
    series = defaultdict(list)
    for window in run_named_query(data_dir, "labelled_windows").to_pylist():
        series[window["subject_id"], window["channel"]].append(window["score"])
    return [
        (*key, *reference_sigma_clip(scores))
        for key, scores in series.items()
        if len(scores) >= 10
    ]


def test_resting_baseline(spark, data_dir, baselines):
    assert_rows_equal(learning.resting_baseline(spark, data_dir), baselines)


def test_baseline_is_unchanged_when_series_exceed_tail_length(
    spark, data_dir, baselines
):
    analysis_df = Workspace(spark, data_dir).table("eeg_analysis")
    assert_rows_equal(compute_resting_baselines(analysis_df, tail_length=10), baselines)


@pytest.mark.parametrize("tail_length", [1, 1000])
def test_sigma_clipping_handles_zero_variance_and_keeps_boundary_scores(
    spark, tail_length
):
    series = {
        "equal": [0.125] * 20 + [1.0, 1e3, 1e6],
        "tied": [0.25] * 17 + [0.25 - 3 / 64, 0.25 + 3 / 64],
    }
    rows = [
        (timestamp_at(n), timestamp_at(n), "s", name, score, 1)
        for name in series
        for n, score in enumerate(series[name])
    ]
    assert collect_sorted_tuples(
        compute_resting_baselines(
            create_df(spark, rows, schemas.ANALYSIS), tail_length=tail_length
        )
    ) == [
        ("s", "equal", 23, 20, 3, 0.125, 0.0, 0.125),
        ("s", "tied", 19, 19, 0, 0.25, 1 / 64, 0.296875),
    ]


def test_indicator_calibration_minimizes_loss(spark, data_dir):
    examples_by_channel = defaultdict(list)
    for window in run_named_query(data_dir, "labelled_windows").to_pylist():
        examples_by_channel[window["channel"]].append(
            (window["score"], window["is_positive"])
        )
    rows = collect_sorted_tuples(learning.indicator_calibration(spark, data_dir))
    assert [row[0] for row in rows] == sorted(examples_by_channel)
    for channel, n_scored, n_positive, intercept, slope in rows:
        scores, labels = np.array(examples_by_channel[channel]).T
        assert (n_scored, n_positive) == (len(scores), labels.sum())
        assert newton_error(scores, labels, intercept, slope) < 1e-8


def test_calibration_converges_from_poor_initial_estimate(spark):
    rng = np.random.default_rng(1)
    single_bin_scores = np.float32(rng.uniform(100, 127, 2000))
    cases = {
        "separable_in_one_bin": (single_bin_scores, single_bin_scores > 110),
        "one_class": (np.float32([0.1, 0.2]), np.array([True, True])),
        "outlier": (
            np.float32([0, 0.1, 0.5, 0.6, 1e6]),
            np.array([False, False, True, True, False]),
        ),
    }
    rows = [
        (name, float(score), bool(label))
        for name, case in cases.items()
        for score, label in zip(*case)
    ]
    windows_df = create_df(
        spark, rows, "channel STRING, score FLOAT, is_positive BOOLEAN"
    )
    curves = collect_sorted_tuples(
        calibration.fit_curves(windows_df, bins_per_doubling=1)
    )
    assert len(curves) == len(cases)
    assert all(
        newton_error(*cases[name], intercept, slope) < 1e-7
        for name, intercept, slope in curves
    )


def test_segment_classifier_scores_all_usable_holdout_segments(spark, data_dir):
    holdout_rows = [
        row
        for row in read_rows(data_dir, "signal_segments")
        if row["start_time"] >= CUTOFF
    ]
    usable_rows = [
        row
        for row in holdout_rows
        if brute.to_array_if_usable(row["samples"]) is not None
    ]
    expected = sorted((row["segment_id"], row["is_seizure"]) for row in usable_rows)
    rows = collect_sorted_tuples(learning.segment_seizure_classifier(spark, data_dir))
    assert [row[:2] for row in rows] == expected
    assert all(0 <= row[2] <= 1 for row in rows)


def test_segment_classifier_is_accurate_on_holdout_segments(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    train_labels = [
        row["is_seizure"]
        for row in read_rows(large_dir, "signal_segments")
        if row["start_time"] < CUTOFF
    ]
    base_rate = np.mean([label for label in train_labels if label is not None])
    assert_accurate(
        collect_dicts(learning.segment_seizure_classifier(spark, large_dir)),
        "is_seizure",
        base_rate,
        0.85,
        0.7,
    )


def test_moment_classifier_is_accurate_on_holdout_moments(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    moments = list(
        zip(
            *run_named_query(large_dir, "labelled_moments")
            .drop_columns("score")
            .to_pydict()
            .values()
        )
    )
    predictions_df = learning.moment_seizure_classifier(spark, large_dir)
    assert_rows_equal(
        predictions_df.drop("probability"),
        [moment for moment in moments if moment[1] >= CUTOFF],
    )
    base_rate = np.mean([label for _, time, label in moments if time < CUTOFF])
    assert_accurate(collect_dicts(predictions_df), "is_positive", base_rate, 0.82, 0.8)


def test_moment_classifier_does_not_leak_future_scores_or_labels(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, awkward_dir)
    analysis_df = workspace.table("eeg_analysis")
    notes_df = workspace.table("seizure_notes")
    is_early = col("ingest_time") <= clock.timestamp_literal(datetime(2024, 3, 28))
    expected_df = detectors.classify_moments(
        analysis_df, notes_df, CUTOFF, str(tmp_path / "whole")
    ).filter(is_early)
    train_notes_df = notes_df.filter(
        col("onset_time") < clock.timestamp_literal(CUTOFF)
    )
    actual_df = detectors.classify_moments(
        analysis_df.filter(is_early), train_notes_df, CUTOFF, str(tmp_path / "blind")
    )
    assert_rows_equal(
        actual_df.drop("is_positive"),
        collect_sorted_tuples(expected_df.drop("is_positive")),
        tolerance=1e-6,
    )


def test_classifier_predicts_one_half_without_training_data(spark, tmp_path):
    segments_df = create_df(
        spark,
        [(1, "s", "c", CUTOFF, [1.0, 5.0] * 8, True)],
        schemas.TABLES["signal_segments"],
    )
    assert_rows_equal(
        detectors.classify_segments(segments_df, CUTOFF, str(tmp_path / "model")),
        [(1, True, 0.5)],
    )


def min_inertia(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(100):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            sq_dists = np.square(points[:, None] - centroids).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_dists.argmin(axis=1) == i].mean(axis=0)
                    for i in np.unique(sq_dists.argmin(axis=1))
                ]
            )
        best_inertia = min(best_inertia, sq_dists.min(axis=1).sum())
    return best_inertia


def test_segment_clusters(spark, data_dir):
    relative_powers = defaultdict(list)
    for segment_id, _, _, relative_power in collect_sorted_tuples(
        segments.fourier_band_power(spark, data_dir).dropna()
    ):
        relative_powers[segment_id].append(relative_power)
    segment_ids, cluster_ids, distances = map(
        np.array,
        zip(*collect_sorted_tuples(learning.segment_clusters(spark, data_dir))),
    )
    assert list(segment_ids) == list(relative_powers)
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    points = np.array(list(relative_powers.values()))
    centroid_distances = np.linalg.norm(
        points[:, None] - [points[cluster_ids == i].mean(axis=0) for i in range(4)],
        axis=2,
    )
    np.testing.assert_allclose(
        distances,
        centroid_distances[np.arange(len(segment_ids)), cluster_ids],
        atol=1e-12,
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-12) >= 0.98
    assert np.square(distances).sum() <= 1.05 * min_inertia(points, 4)


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 4])
def test_up_to_k_distinct_points_form_separate_clusters(spark, n_distinct):
    cluster_ids = ([0] * 200 + list(range(n_distinct))) * bool(n_distinct)
    rows = [
        (i, [0.1 + 1e-9 * cluster_id, 0.3, 0.2, 0.2, 0.2])
        for i, cluster_id in enumerate(cluster_ids)
    ]
    assignments_df, centroids_df = clusters.cluster_points(
        create_df(spark, rows, "segment_id BIGINT, point ARRAY<DOUBLE>")
    )
    assert_rows_equal(
        assignments_df,
        [(i, cluster_id, 0.0) for i, cluster_id in enumerate(cluster_ids)],
        tolerance=1e-12,
    )
    assert centroids_df.count() == n_distinct
