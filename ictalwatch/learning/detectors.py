"""Seizure detectors: logistic regression on features of signal segments or of a subject's stored scores.

Both models are trained on data before a cutoff, saved, and applied to later data. With only a few dozen features,
they are fitted by iteratively reweighted least squares (IRLS), which needs just a few passes over the examples.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ictalwatch.functions import clock, spectral, wavelet
from ictalwatch.functions.indicator import compute_abnormality
from ictalwatch.operators import evaluation, scores, segments
from ictalwatch.operators.layout import cached
from ictalwatch.operators.sequences import with_lookback_blocks
from ictalwatch.session import materialize
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING

_WAVELET_LEVELS = 5

SEGMENT_FEATURES = (
    f"score.abnormality_indicator / {ALERT_THRESHOLD}",
    "score.detail_entropy",
    "score.surrogate_entropy",
    "ln(size(samples))",
    f"score.abnormality_indicator / {ALERT_THRESHOLD} * ln(size(samples) / 1024)",
    "ln(1 + aggregate(band_powers, 0D, (total, power) -> total + power))",
    *(
        f"sqrt(coalesce(power_shares[{band}], 0))"
        for band in range(len(spectral.CLINICAL_BANDS))
    ),
    *(
        f"ln(1 + bands[{band}].energy / size(samples))"
        for band in range(_WAVELET_LEVELS + 1)
    ),
)

# Cross-channel aggregates of ``level`` (score / alert threshold) for each moment (subject and ingest time).
_MOMENT_AGGREGATES = {
    "peak": "max(level)",
    "mean": "avg(level)",
    "spread": "stddev_pop(level)",
    "alerting_share": "avg(int(level > 1))",
    "raised_count": "ln(1 + count_if(level > 0.5))",
}
_MAX_LEVEL = 4
_TRAILING_SPANS_S = (WINDOWING.hop_s, WINDOWING.size_s, 120)

MOMENT_FEATURES = (
    "ln(n_channels)",
    "least(peak, 1)",
    *_MOMENT_AGGREGATES,
    *(
        f"{name}_{span_s}"
        for name in _MOMENT_AGGREGATES
        for span_s in _TRAILING_SPANS_S
    ),
)


def extract_segment_features(segments_df: DataFrame) -> DataFrame:
    """Compute wavelet, spectral and entropy ``features`` for each usable segment, using only its samples."""
    with_metrics = segments.filter_usable(segments_df).select(
        "*",
        compute_abnormality("samples", lit("features")).alias("score"),
        wavelet.band_energies("samples", _WAVELET_LEVELS).alias("bands"),
        spectral.band_powers("samples").alias("band_powers"),
    )
    return with_metrics.withColumn(
        "power_shares", segments.normalise_by_sum("band_powers")
    ).selectExpr(
        "segment_id",
        "start_time",
        "is_seizure",
        f"array({', '.join(SEGMENT_FEATURES)}) AS features",
    )


def extract_moment_features(analysis: DataFrame) -> DataFrame:
    """Compute ``features`` for each moment from cross-channel score aggregates and their trailing means."""
    # Clip levels so that a single extreme artifact can't dominate a linear model.
    level = expr(
        f"greatest(least(double(score) / {ALERT_THRESHOLD}, {_MAX_LEVEL}), -{_MAX_LEVEL})"
    )
    moment_stats = (
        scores.get_scored_windows(analysis)
        .withColumn("level", level)
        .groupBy("subject_id", "ingest_time")
        .agg(
            F.count("*").alias("n_channels"),
            *(expr(sql).alias(name) for name, sql in _MOMENT_AGGREGATES.items()),
        )
    )
    # Derive trailing means from differences of running sums. Unlike a sliding frame, this costs the same for any span.
    window_spec = Window.partitionBy("subject_id", "block").orderBy("time_us")
    running_window = window_spec.rangeBetween(Window.unboundedPreceding, 0)
    trailing_means = {}
    for span_s in _TRAILING_SPANS_S:
        lagged_window = window_spec.rangeBetween(
            Window.unboundedPreceding, -span_s * clock.MICROS_PER_SECOND - 1
        )
        count = col("n_so_far") - F.count("*").over(lagged_window)
        for name in _MOMENT_AGGREGATES:
            total = col(f"{name}_so_far") - coalesce(
                F.sum(name).over(lagged_window), lit(0)
            )
            trailing_means[f"{name}_{span_s}"] = total / count
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window)
        for name in _MOMENT_AGGREGATES
    }
    return (
        with_lookback_blocks(moment_stats, "ingest_time", max(_TRAILING_SPANS_S))
        .withColumn("time_us", clock.epoch_micros("ingest_time"))
        .withColumns({"n_so_far": F.count("*").over(running_window), **running_sums})
        .withColumns(trailing_means)
        .filter("NOT is_copy")
        .selectExpr(
            "subject_id",
            "ingest_time",
            f"array({', '.join(MOMENT_FEATURES)}) AS features",
        )
    )


def train(
    examples: DataFrame,
    label_col: str,
    n_features: int,
    model_path: str,
    penalty: float,
) -> None:
    """Fit a logistic model to the labelled ``examples`` and save it to ``model_path``, which must not exist yet."""
    # Add one low-weight, all-zero example per class so the fit stays well defined when a class is missing.
    dummy_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        f"array_repeat(0D, {n_features}) AS features",
        "double(id) AS label",
        "0.01D AS weight",
    )
    labelled = examples.dropna(subset=label_col).selectExpr(
        "features", f"double({label_col}) AS label", "1D AS weight"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=penalty, tol=1e-2
    )
    with cached(
        labelled.unionByName(dummy_examples).withColumn(
            "features", array_to_vector("features")
        )
    ) as training_data:
        regression.fit(training_data).save(model_path)


def with_probability(examples: DataFrame, model_path: str) -> DataFrame:
    """Replace ``features`` with the seizure ``probability`` predicted by the saved model."""
    model = GeneralizedLinearRegressionModel.load(model_path).setPredictionCol(
        "probability"
    )
    return model.transform(
        examples.withColumn("features", array_to_vector("features"))
    ).drop("features")


def classify_segments(
    segments_df: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the labelled segments that start before ``cutoff``, and score all usable later ones."""
    examples = materialize(extract_segment_features(segments_df))
    is_before_cutoff = col("start_time") < clock.timestamp_literal(cutoff)
    train(
        examples.filter(is_before_cutoff),
        "is_seizure",
        len(SEGMENT_FEATURES),
        model_path,
        penalty=0.01,
    )
    return with_probability(examples.filter(~is_before_cutoff), model_path).drop(
        "start_time"
    )


def classify_moments(
    analysis: DataFrame, annotations_df: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the moments before ``cutoff``, and score each later one using its subject's scores up to that time."""
    examples = materialize(
        evaluation.with_label(
            extract_moment_features(analysis), analysis, annotations_df
        )
    )
    is_before_cutoff = col("ingest_time") < clock.timestamp_literal(cutoff)
    train(
        examples.filter(is_before_cutoff),
        "is_positive",
        len(MOMENT_FEATURES),
        model_path,
        penalty=0.001,
    )
    return with_probability(examples.filter(~is_before_cutoff), model_path)
