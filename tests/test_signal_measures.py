"""Test properties of the wavelet transform, surrogate, entropy and indicator that must hold for any signal."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ictalwatch.functions import entropy, spectral, wavelet
from ictalwatch.functions.indicator import indicator_of
from tests import brute_force as brute
from tests.awkward_tables import make_signal

voltages = st.floats(-4096, 4096, width=32) | st.integers(-3, 3).map(float)
signals = st.lists(voltages, min_size=8, max_size=200).map(np.array)
property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(signals, st.integers(1, 3), st.sampled_from([0.0, 0.1, 0.2, 1.0, 50.0]))
def test_entropy_matches_brute_force(signal, order, radius_ratio):
    assert entropy.entropy_of(signal, order, radius_ratio) == pytest.approx(
        brute.entropy(signal, order, radius_ratio), abs=1e-9
    )


@pytest.mark.parametrize("length", [63, 64, 65, 1279, 1280, 1281, 2561, 3000])
def test_entropy_is_exact_at_word_and_chunk_boundaries(length):
    signal = np.round(make_signal(length, length, rhythm=4))
    expected = [brute.entropy(signal, order) for order in (1, 2, 3)]
    assert entropy.entropies_of(signal, [1, 2, 3], 0.2) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize("steps", [1, 2, 3, 7])
def test_entropy_matches_brute_force_for_differences_near_radius(steps):
    signal = np.round(make_signal(400, steps)) * 0.1
    radius_ratio = 0.1 * steps / signal.std(ddof=1)
    assert entropy.entropy_of(signal, 2, radius_ratio) == pytest.approx(
        brute.entropy(signal, 2, radius_ratio), abs=1e-12
    )


@pytest.mark.parametrize("rhythm", [0, 10, 200])
def test_entropy_estimate_is_close_on_long_signals_and_exact_on_short_signals(rhythm):
    signal = make_signal(15360, 5, rhythm)
    assert entropy.entropy_estimate_of(signal, 1024) == pytest.approx(
        entropy.entropy_of(signal), abs=0.05
    )
    for short_signal in (signal[:8], signal[:1026]):
        assert entropy.entropy_estimate_of(short_signal, 1024) == pytest.approx(
            entropy.entropy_of(short_signal)
        )


@property_test_settings
@given(signals, st.floats(-100, 100))
def test_wavelet_detail_is_invariant_to_dc_offset(signal, offset):
    np.testing.assert_allclose(
        wavelet.detail_of(signal + offset, 2), brute.wavelet_detail(signal), atol=1e-9
    )


def test_wavelet_detail_of_cubic_is_zero_away_from_edges():
    detail = wavelet.detail_of(np.linspace(-1, 2, 4096) ** 3, 2)
    assert len(detail) == 1029
    np.testing.assert_allclose(detail[6:-6], 0, atol=1e-12)


@property_test_settings
@given(signals, st.text(max_size=5))
def test_surrogate_preserves_amplitude_spectrum(signal, seed):
    surrogate = spectral.surrogate_of(signal, seed)
    assert len(surrogate) == len(signal) // 2 * 2
    np.testing.assert_allclose(
        np.abs(np.fft.rfft(surrogate))[1:-1],
        np.abs(np.fft.rfft(signal))[1:-1],
        atol=1e-7,
    )


def test_indicator_is_high_for_rhythmic_signals_and_near_zero_for_noise():
    noise_score, rhythmic_score = (
        np.mean(
            [
                indicator_of(make_signal(4096, n, amplitude), str(n))[2]
                for n in range(20)
            ]
        )
        for amplitude in (0, 80)
    )
    assert abs(noise_score) < 0.03
    assert rhythmic_score > 0.2
