"""Discrete wavelet transform with Daubechies-4 filters and symmetric padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from ictalwatch.functions.arrays import apply_signal_udf

# The 8-tap Daubechies low-pass decomposition filter (Daubechies 1988); the high-pass filter is its quadrature mirror.
LOW_PASS = np.array(
    [
        -0.010597401785069032,
        0.0328830116668852,
        0.030841381835560764,
        -0.18703481171909309,
        -0.027983769416859854,
        0.6308807679298589,
        0.7148465705529157,
        0.2303778133088965,
    ]
)
HIGH_PASS = LOW_PASS[::-1] * np.tile([-1.0, 1.0], 4)


def _filter_and_downsample(signal: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """Convolve the symmetrically padded signal with ``taps`` and downsample by two."""
    pad_width = len(taps) - 1
    padded = np.concatenate(
        [signal[:pad_width][::-1], signal, signal[-pad_width:][::-1]]
    )
    return np.convolve(padded, taps, mode="valid")[1::2]


def approximation_of(signal: np.ndarray, level: int) -> np.ndarray:
    """Compute the approximation coefficients of one signal at ``level``."""
    for _ in range(level):
        signal = _filter_and_downsample(signal, LOW_PASS)
    return signal


def detail_of(signal: np.ndarray, level: int) -> np.ndarray:
    """Compute the detail coefficients of one signal at ``level``."""
    return _filter_and_downsample(approximation_of(signal, level - 1), HIGH_PASS)


def bands_of(signal: np.ndarray, levels: int) -> list[tuple[str, np.ndarray]]:
    """Decompose one signal into ``(band name, coefficients)`` pairs."""
    detail_bands = []
    for level in range(1, levels + 1):
        detail_bands.append((f"d{level}", _filter_and_downsample(signal, HIGH_PASS)))
        signal = _filter_and_downsample(signal, LOW_PASS)
    return [*detail_bands, (f"a{levels}", signal)]


def band_energies_of(signal: np.ndarray, levels: int) -> list[tuple[str, int, float]]:
    """Return the name, coefficient count and energy of each band of one signal."""
    return [
        (name, len(values), np.square(values).sum())
        for name, values in bands_of(signal, levels)
    ]


def detail_coefficients(signal: Column | str, level: int = 2) -> Column:
    """Compute the detail coefficients at ``level``. At 256 Hz, level 2 covers 32 to 64 Hz."""
    return apply_signal_udf(detail_of, "array<double>", signal, lit(level))


def approximation_coefficients(signal: Column | str, level: int = 2) -> Column:
    """Compute the approximation coefficients at ``level``. At 256 Hz, level 2 covers everything below 32 Hz."""
    return apply_signal_udf(approximation_of, "array<double>", signal, lit(level))


def decompose(signal: Column | str, levels: int) -> Column:
    """Compute the full decomposition: detail bands ``d1``, ``d2``, ... and the last level's approximation."""
    return apply_signal_udf(
        bands_of,
        "array<struct<band: string, coefficients: array<double>>>",
        signal,
        lit(levels),
    )


def band_energies(signal: Column | str, levels: int) -> Column:
    """Compute the coefficient count and energy (sum of squares) of each band returned by ``decompose``."""
    return_type = "array<struct<band: string, n_coefficients: int, energy: double>>"
    return apply_signal_udf(band_energies_of, return_type, signal, lit(levels))
