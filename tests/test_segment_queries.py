"""Test the segment queries against brute-force implementations of the signal measures."""

from collections import defaultdict

import numpy as np
import pytest

from ictalwatch.plans import segments as queries
from tests import brute_force as brute
from tests.support import assert_rows_equal, read_rows, collect_dicts

BANDS = {
    "delta": (0.5, 4),
    "theta": (4, 8),
    "alpha": (8, 13),
    "beta": (13, 30),
    "gamma": (30, np.inf),
}


@pytest.fixture(scope="session")
def segments(data_dir):
    return {row["segment_id"]: row for row in read_rows(data_dir, "signal_segments")}


@pytest.fixture(scope="session")
def signals(segments):
    return {
        segment_id: x
        for segment_id, row in segments.items()
        if (x := brute.to_array_if_usable(row["samples"])) is not None
    }


@pytest.fixture(scope="session")
def entropies(segments, signals):
    exact_entropies = {
        segment_id: brute.entropy(x) for segment_id, x in signals.items()
    }
    return [
        (segment_id, len(row["samples"] or ()), exact_entropies.get(segment_id))
        for segment_id, row in segments.items()
    ]


def with_shares(rows):
    total = sum(row[-1] for row in rows)
    return [(*row, row[-1] / total if total else None) for row in rows]


def test_wavelet_detail(spark, data_dir, signals):
    expected = [
        (segment_id, pos, brute.snap_to_zero(c))
        for segment_id, x in signals.items()
        for pos, c in enumerate(brute.wavelet_detail(x))
    ]
    assert_rows_equal(queries.wavelet_detail(spark, data_dir), expected)


def test_wavelet_approximation(spark, data_dir, signals):
    approximations = {
        segment_id: brute.wavelet_bands(x, 2)["a2"] for segment_id, x in signals.items()
    }
    expected = [
        (segment_id, pos, brute.snap_to_zero(c))
        for segment_id, values in approximations.items()
        for pos, c in enumerate(values)
    ]
    assert_rows_equal(queries.wavelet_approximation(spark, data_dir), expected)


def test_wavelet_band_energy(spark, data_dir, signals):
    expected = []
    for segment_id, x in signals.items():
        bands = brute.wavelet_bands(x, 5).items()
        expected += with_shares(
            [
                (segment_id, band, len(values), brute.snap_to_zero((values**2).sum()))
                for band, values in bands
            ]
        )
    assert_rows_equal(queries.wavelet_band_energy(spark, data_dir), expected)


def test_fourier_band_power(spark, data_dir, signals):
    expected = []
    for segment_id, x in signals.items():
        n, spectrum = len(x), np.fft.fft(x)
        bins = [
            (256 * k / n, (1 if 2 * k == n else 2) * abs(spectrum[k]) ** 2 / n**2)
            for k in range(1, n // 2 + 1)
        ]
        powers = {
            band: sum(power for hz, power in bins if low <= hz < high)
            for band, (low, high) in BANDS.items()
        }
        expected += with_shares(
            [
                (segment_id, band, brute.snap_to_zero(power))
                for band, power in powers.items()
            ]
        )
    assert_rows_equal(queries.fourier_band_power(spark, data_dir), expected)


def test_phase_surrogate(spark, data_dir, signals):
    surrogates = {
        segment_id: brute.surrogate(x, str(segment_id))
        for segment_id, x in signals.items()
    }
    expected = [
        (segment_id, pos, brute.snap_to_zero(v))
        for segment_id, values in surrogates.items()
        for pos, v in enumerate(values)
    ]
    assert_rows_equal(queries.phase_surrogate(spark, data_dir), expected)


def test_approximate_entropy(spark, data_dir, entropies):
    assert_rows_equal(queries.approximate_entropy(spark, data_dir), entropies)


def test_entropy_estimate_is_close(spark, data_dir, entropies):
    estimates = {
        row["segment_id"]: row
        for row in collect_dicts(queries.approximate_entropy_estimate(spark, data_dir))
    }
    assert len(estimates) == len(entropies)
    errors = []
    for segment_id, n_samples, exact_entropy in entropies:
        assert estimates[segment_id]["n_samples"] == n_samples
        if exact_entropy in (None, 0):
            assert estimates[segment_id]["entropy_estimate"] == exact_entropy
        else:
            errors.append(
                abs(estimates[segment_id]["entropy_estimate"] - exact_entropy)
            )
    assert max(errors) < 0.1 and np.mean(errors) < 0.01


def test_segment_indicator(spark, data_dir, segments, signals):
    scores = {
        segment_id: brute.indicator(x, str(segment_id))
        for segment_id, x in signals.items()
    }
    assert_rows_equal(
        queries.segment_indicator(spark, data_dir),
        [(segment_id, *scores.get(segment_id, [None] * 3)) for segment_id in segments],
    )


def test_subband_entropy(spark, data_dir, signals):
    expected = [
        (segment_id, band, brute.entropy(values) if np.ptp(x) else 0.0)
        for segment_id, x in signals.items()
        for band, values in brute.wavelet_bands(x, 3).items()
    ]
    assert_rows_equal(queries.subband_entropy(spark, data_dir), expected)


def test_entropy_parameter_sweep(spark, data_dir, segments, signals):
    entropies_by_group = defaultdict(list)
    for segment_id, x in signals.items():
        if (label := segments[segment_id]["is_seizure"]) is not None:
            for order in (1, 2, 3):
                for percent in (10, 15, 20, 25):
                    value = (
                        brute.entropy(brute.wavelet_detail(x), order, percent / 100)
                        if np.ptp(x)
                        else 0.0
                    )
                    entropies_by_group[order, percent, label].append(value)
    expected = [
        (*key, len(v), np.mean(v), np.std(v, ddof=1) if len(v) > 1 else None)
        for key, v in entropies_by_group.items()
    ]
    assert_rows_equal(queries.entropy_parameter_sweep(spark, data_dir), expected)


def test_surrogate_significance_agrees_with_independent_surrogates(
    spark, data_dir, signals
):
    rows = {
        row["segment_id"]: row
        for row in collect_dicts(queries.surrogate_significance(spark, data_dir))
    }
    assert set(rows) == {segment_id for segment_id, x in signals.items() if np.ptp(x)}
    rng, n_mismatches = np.random.default_rng(0), 0
    for segment_id, row in rows.items():
        detail = brute.wavelet_detail(signals[segment_id])
        detail_entropy = brute.entropy(detail)
        phases = rng.uniform(0, np.pi, (100, len(detail) // 2 + 1))
        surrogate_entropies = np.array(
            [
                brute.entropy(brute.rotate_phases(detail, phase_shifts))
                for phase_shifts in phases
            ]
        )
        assert row["detail_entropy"] == pytest.approx(detail_entropy, abs=1e-9)
        n_mismatches += (
            abs(row["surrogate_mean"] - surrogate_entropies.mean())
            > surrogate_entropies.std() + 1e-9
            or abs(row["surrogate_stddev"] - surrogate_entropies.std())
            > 0.6 * surrogate_entropies.std() + 1e-9
            or abs(row["p_value"] - (surrogate_entropies <= detail_entropy).mean())
            > 0.4
        )
    assert n_mismatches <= np.ceil(0.05 * len(rows))
