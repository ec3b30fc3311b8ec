"""Signal metrics for single-channel segments, stored as one ``samples`` array per ``segment_id``.

A segment is usable if it has at least 8 samples, none of them null, NaN or infinite. Unusable segments get null
metrics in results with one row per segment, and are excluded from results with multiple rows per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    inline,
    inline_outer,
    lit,
    posexplode_outer,
    stddev_samp,
    transform,
    try_divide,
    when,
)

from ictalwatch.functions import entropy, spectral, wavelet
from ictalwatch.functions.arrays import denoised, is_valid_signal
from ictalwatch.functions.indicator import (
    DETAIL_LEVEL,
    compute_abnormality,
    surrogate_entropies,
)

_IS_FLAT = "array_min(samples) = array_max(samples)"


def filter_usable(segments: DataFrame) -> DataFrame:
    """Return the segments whose samples form a valid signal."""
    return segments.filter(is_valid_signal("samples"))


def _samples_if_usable() -> Column:
    return when(is_valid_signal("samples"), col("samples"))


def _seed() -> Column:
    return col("segment_id").cast("string")


def _explode_series(segments: DataFrame, series: Column, output_col: str) -> DataFrame:
    arrays = filter_usable(segments).select("segment_id", series.alias("series"))
    exploded = arrays.select(
        "segment_id", posexplode_outer("series").alias("pos", output_col)
    )
    return exploded.withColumn(output_col, denoised(col(output_col)))


def _compute_segment_metric(
    segments: DataFrame, metric: Column, output_col: str
) -> DataFrame:
    n_samples = coalesce(array_size("samples"), lit(0)).alias("n_samples")
    return segments.select("segment_id", n_samples, denoised(metric).alias(output_col))


def normalise_by_sum(values: Column | str) -> Column:
    """Divide each array element by the array's sum, returning null elements if the sum is 0."""
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return transform(values, lambda value: try_divide(value, total))


def wavelet_detail(segments: DataFrame, level: int = DETAIL_LEVEL) -> DataFrame:
    """Return one row per wavelet detail coefficient."""
    return _explode_series(
        segments, wavelet.detail_coefficients("samples", level), "coefficient"
    )


def wavelet_approximation(segments: DataFrame, level: int = DETAIL_LEVEL) -> DataFrame:
    """Return one row per wavelet approximation coefficient."""
    return _explode_series(
        segments, wavelet.approximation_coefficients("samples", level), "coefficient"
    )


def phase_surrogate(segments: DataFrame) -> DataFrame:
    """Return one row per value of each segment's surrogate, seeded by the segment ID."""
    return _explode_series(
        segments, spectral.surrogate("samples", _seed()), "surrogate_value"
    )


def band_energy(segments: DataFrame, levels: int = 5) -> DataFrame:
    """Return one row per wavelet band with its energy and its share of the segment's total energy."""
    bands = filter_usable(segments).select(
        "segment_id", wavelet.band_energies("samples", levels).alias("bands")
    )
    energies = bands.withColumn("energy", transform("bands.energy", denoised))
    band_structs = arrays_zip(
        "bands.band", "bands.n_coefficients", "energy", normalise_by_sum("energy")
    )
    return energies.select(
        "segment_id",
        inline(band_structs).alias("band", "n_coefficients", "energy", "energy_share"),
    )


def with_band_powers(segments: DataFrame) -> DataFrame:
    """Return usable segments with ``band_powers`` and ``power_shares`` arrays, in clinical band order."""
    return (
        filter_usable(segments)
        .withColumn("band_powers", spectral.band_powers("samples"))
        .withColumn("band_powers", transform("band_powers", denoised))
        .withColumn("power_shares", normalise_by_sum("band_powers"))
    )


def band_power(segments: DataFrame) -> DataFrame:
    """Return one row per clinical band with its spectral power and its share of the total across all five bands."""
    band_structs = arrays_zip(
        lit(list(spectral.CLINICAL_BANDS)), "band_powers", "power_shares"
    )
    return with_band_powers(segments).select(
        "segment_id", inline(band_structs).alias("band", "band_power", "power_share")
    )


def approximate_entropy(segments: DataFrame) -> DataFrame:
    """Return each segment's sample count and its approximate entropy (ApEn), computed exactly."""
    return _compute_segment_metric(
        segments, entropy.approximate_entropy(_samples_if_usable()), "entropy"
    )


def entropy_estimate(segments: DataFrame) -> DataFrame:
    """Return each segment's sample count and entropy, using an estimate for long segments."""
    return _compute_segment_metric(
        segments, entropy.entropy_estimate(_samples_if_usable()), "entropy_estimate"
    )


def indicator(segments: DataFrame) -> DataFrame:
    """Compute the abnormality indicator and its two input entropies. Unlike windows, segments may have any length."""
    scored = segments.select(
        "segment_id", compute_abnormality(_samples_if_usable(), _seed()).alias("score")
    )
    return scored.select("segment_id", "score.*")


def subband_entropy(segments: DataFrame, levels: int = 3) -> DataFrame:
    """Return one row per wavelet band with the entropy of its coefficients."""
    bands = filter_usable(segments).select(
        "segment_id",
        expr(_IS_FLAT).alias("is_flat"),
        wavelet.decompose("samples", levels).alias("bands"),
    )
    band_entropy = entropy.approximate_entropy(
        when(~col("is_flat"), col("coefficients"))
    )
    return bands.select("segment_id", "is_flat", inline_outer("bands")).select(
        "segment_id",
        "band",
        denoised(coalesce(band_entropy, lit(0.0))).alias("entropy"),
    )


def entropy_sweep(
    segments: DataFrame,
    orders: Sequence[int] = (1, 2, 3),
    radius_percents: Sequence[int] = (10, 15, 20, 25),
) -> DataFrame:
    """Compute the mean and standard deviation of wavelet detail entropy per order, match radius and seizure label."""
    details = filter_usable(segments.filter("is_seizure IS NOT NULL")).select(
        "is_seizure",
        wavelet.detail_coefficients(
            when(~expr(_IS_FLAT), col("samples")), DETAIL_LEVEL
        ).alias("detail"),
    )
    per_radius = details.withColumn(
        "r_percent", explode(lit(list(radius_percents)))
    ).withColumn(
        "entropies",
        entropy.entropies_by_order("detail", orders, col("r_percent") / 100),
    )
    by_order = arrays_zip(
        lit(list(orders)), coalesce("entropies", lit([0.0] * len(orders)))
    )
    return (
        per_radius.select(
            "is_seizure", "r_percent", inline(by_order).alias("order_m", "entropy")
        )
        .withColumn("entropy", denoised(col("entropy")))
        .groupBy("order_m", "r_percent", "is_seizure")
        .agg(
            count("*").alias("n_segments"),
            avg("entropy").alias("mean_entropy"),
            stddev_samp("entropy").alias("stddev_entropy"),
        )
    )


def surrogate_significance(segments: DataFrame, n_surrogates: int = 19) -> DataFrame:
    """Run a rank-based surrogate data test on each non-constant segment.

    ``p_value`` estimates the probability that a random series with the same spectrum is at least as regular as the
    segment's detail coefficients. With 19 surrogates, the minimum p-value is 0.05.
    """
    details = (
        filter_usable(segments)
        .filter(f"NOT ({_IS_FLAT})")
        .select(
            "segment_id",
            wavelet.detail_coefficients("samples", DETAIL_LEVEL).alias("detail"),
        )
    )
    per_surrogate = details.select(
        "segment_id",
        entropy.approximate_entropy("detail").alias("detail_entropy"),
        surrogate_entropies("detail", "segment_id", n_surrogates).alias("entropies"),
    ).withColumn("entropy", explode_outer("entropies"))
    return per_surrogate.groupBy("segment_id").agg(
        denoised(first("detail_entropy")).alias("detail_entropy"),
        avg("entropy").alias("surrogate_mean"),
        stddev_samp("entropy").alias("surrogate_stddev"),
        (
            (1 + count_if(col("entropy") <= col("detail_entropy"))) / (1 + n_surrogates)
        ).alias("p_value"),
    )
