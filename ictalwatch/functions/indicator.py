"""The abnormality indicator.

During a seizure the EEG becomes more regular than its spectrum explains. The indicator measures this as the
approximate entropy of a phase-randomised surrogate of the level-2 wavelet detail, minus the entropy of the detail
itself. It is near 0 at rest and rises with rhythmic activity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from ictalwatch.functions.arrays import NOISE_FLOOR, apply_signal_udf
from ictalwatch.functions.entropy import entropy_of
from ictalwatch.functions.spectral import shift_phases, surrogate_of
from ictalwatch.functions.wavelet import detail_of

DETAIL_LEVEL = 2


def indicator_of(signal: np.ndarray, seed: str) -> tuple[float, ...]:
    """Return the detail entropy, the surrogate entropy and their difference for one signal."""
    if signal.min() == signal.max():
        # A constant signal's detail coefficients are floating-point noise, so their entropy is meaningless.
        return 0.0, 0.0, 0.0
    detail = detail_of(signal, DETAIL_LEVEL)
    observed = entropy_of(detail)
    expected = entropy_of(surrogate_of(detail, seed))
    return tuple(
        0.0 if abs(value) < NOISE_FLOOR else value
        for value in (observed, expected, expected - observed)
    )


def surrogate_entropies_of(signal: np.ndarray, seed: int, count: int) -> list[float]:
    """Compute the entropies of ``count`` surrogates of one signal."""
    phases = np.random.default_rng(seed % 2**64).uniform(
        0, np.pi, (count, len(signal) // 2 + 1)
    )
    return [entropy_of(surrogate) for surrogate in shift_phases(signal, phases)]


def surrogate_entropies(signal: Column | str, seed: Column | str, count: int) -> Column:
    """Compute the entropies of ``count`` independent surrogates, deterministic for a given integer ``seed``."""
    return apply_signal_udf(
        surrogate_entropies_of, "array<double>", signal, seed, lit(count)
    )


def compute_abnormality(signal: Column | str, seed: Column | str) -> Column:
    """Return a struct of ``detail_entropy``, ``surrogate_entropy``, ``abnormality_indicator``; null for null input."""
    return_type = "struct<detail_entropy: double, surrogate_entropy: double, abnormality_indicator: double>"
    return apply_signal_udf(indicator_of, return_type, signal, seed)
