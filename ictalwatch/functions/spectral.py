"""Spectral analysis: power spectra and phase-randomised surrogates."""

from __future__ import annotations

from hashlib import md5

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from ictalwatch.functions.arrays import apply_signal_udf
from ictalwatch.settings import SAMPLE_RATE_HZ

# Lower bound in Hz of each clinical EEG band. Each band ends where the next begins.
CLINICAL_BANDS = {"delta": 0.5, "theta": 4.0, "alpha": 8.0, "beta": 13.0, "gamma": 30.0}


def band_powers_of(signal: np.ndarray, rate_hz: float) -> np.ndarray:
    """Compute the power of one signal in each of ``CLINICAL_BANDS``."""
    n = len(signal)
    power = 2 * np.abs(np.fft.rfft(signal)) ** 2 / n**2
    if n % 2 == 0:
        power[-1] /= 2
    band_indexes = np.digitize(
        np.arange(len(power)) * rate_hz / n, list(CLINICAL_BANDS.values())
    )
    return np.bincount(band_indexes, power, len(CLINICAL_BANDS) + 1)[1:]


def _generate_seeded_phases(seed: str, n_bins: int) -> np.ndarray:
    """Generate uniform phases in [0, pi) from the leading 32 bits of the MD5 of ``seed|k`` for each bin ``k``."""
    prefix_hash = md5(f"{seed}|".encode(), usedforsecurity=False)
    digests = []
    for k in range(n_bins):
        bin_hash = prefix_hash.copy()
        bin_hash.update(b"%d" % k)
        digests.append(bin_hash.digest())
    return np.pi * np.frombuffer(b"".join(digests), ">u4")[::4] / 2**32


def shift_phases(signal: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Phase-shift each frequency bin of the signal, returning one real series per row of ``phases``."""
    return np.fft.irfft(np.fft.rfft(signal) * np.exp(1j * phases))


def surrogate_of(signal: np.ndarray, seed: str) -> np.ndarray:
    """Generate the phase-randomised surrogate of one signal."""
    return shift_phases(signal, _generate_seeded_phases(seed, len(signal) // 2 + 1))


def band_powers(signal: Column | str, rate_hz: float = SAMPLE_RATE_HZ) -> Column:
    """Compute the one-sided spectral power in each of ``CLINICAL_BANDS``, without tapering or padding."""
    return apply_signal_udf(band_powers_of, "array<double>", signal, lit(rate_hz))


def surrogate(signal: Column | str, seed: Column | str) -> Column:
    """Generate a series with the signal's spectrum and randomised phases. Odd-length signals lose one sample.

    The phases depend only on the ``seed`` string, so results are deterministic across reruns and task retries.
    """
    return apply_signal_udf(surrogate_of, "array<double>", signal, seed)
