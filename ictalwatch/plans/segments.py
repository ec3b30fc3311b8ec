"""Queries on the single-channel signal segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.operators import segments
from ictalwatch.operators.layout import repartition_small_scan
from ictalwatch.plans.workspace import Workspace


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the signal segments, repartitioning a small scan to use all cores."""
    return repartition_small_scan(
        Workspace(spark, data_dir).table("signal_segments"), "segment_id"
    )


def wavelet_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level-2 Daubechies-4 detail coefficients of each valid segment."""
    return segments.wavelet_detail(read_segments(spark, data_dir))


def wavelet_approximation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid segment's level-2 approximation (low-pass filtered, downsampled by 4) for plotting."""
    return segments.wavelet_approximation(read_segments(spark, data_dir))


def wavelet_band_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's energy distribution across five wavelet levels."""
    return segments.band_energy(read_segments(spark, data_dir))


def fourier_band_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's spectral power in the five clinical EEG bands."""
    return segments.band_power(read_segments(spark, data_dir))


def phase_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic phase-randomised surrogate for each valid segment."""
    return segments.phase_surrogate(read_segments(spark, data_dir))


def approximate_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's order-2 approximate entropy, a measure of regularity."""
    return segments.approximate_entropy(read_segments(spark, data_dir))


def approximate_entropy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate entropy in linear time: exact for short segments, estimated for long ones."""
    return segments.entropy_estimate(read_segments(spark, data_dir))


def segment_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormality indicator of each segment."""
    return segments.indicator(read_segments(spark, data_dir))


def subband_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each wavelet band, to compare the level-2 detail with the other bands."""
    return segments.subband_entropy(read_segments(spark, data_dir))


def entropy_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each entropy order and match radius separates seizure segments from normal ones."""
    return segments.entropy_sweep(read_segments(spark, data_dir))


def surrogate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each segment's regularity for statistical significance against 19 surrogates."""
    return segments.surrogate_significance(read_segments(spark, data_dir))
