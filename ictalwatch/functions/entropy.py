"""Approximate entropy (Pincus 1991): how unpredictable the next value is, given the ones before it.

Two templates (subsequences of consecutive values) match if their Chebyshev distance is at most the radius, a fraction
of the series' sample standard deviation. With ``phi(d)`` the mean log fraction of length-``d`` templates that match
each template, the entropy of order ``m`` is ``phi(m) - phi(m + 1)``.

Counting matches dominates the cost of scoring, so it uses bitsets to do 64 comparisons at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from ictalwatch.functions.arrays import apply_signal_udf

ORDER = 2
RADIUS_RATIO = 0.2

_WORD_BITS = 64
_BIT_NUMBERS = np.arange(_WORD_BITS)[:, None]
_BIT_MASKS = np.uint64(1) << _BIT_NUMBERS.astype(np.uint64)
# Long signals are matched in chunks to keep memory linear in the signal length.
_MAX_CHUNK_LENGTH = 20 * _WORD_BITS


def _rank_ranges(
    signal: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each value's rank and the rank range ``[start, stop)`` of the values within ``radius`` of it."""
    sort_order = signal.argsort()
    values = signal[sort_order]
    stop = values.searchsorted(values + radius, "right")
    # The sum above has rounding error. Correct the bounds using differences, so values exactly one radius apart match.
    padded = np.append(values, np.inf)
    while (too_short := padded[stop] - values <= radius).any():
        stop[too_short] = values.searchsorted(values[stop[too_short]], "right")
    while (too_long := values[stop - 1] - values > radius).any():
        stop[too_long] = values.searchsorted(values[stop[too_long] - 1], "left")
    # Distance is symmetric, so a value's range starts after all the values whose own range ends before it.
    start = np.bincount(stop).cumsum()
    rank = np.empty_like(sort_order)
    rank[sort_order] = np.arange(len(signal))
    return rank, start[rank], stop[rank]


def _build_neighbor_bitsets(
    ranks: np.ndarray, n_words: int, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Build one bitset column per range ``[start, stop)``, marking the positions in ``ranks`` that fall within it.

    Bit ``b`` of word ``w`` represents position ``b * n_words + w``, so advancing one position advances one word.
    ``ranks`` may extend a few positions past ``64 * n_words``, and each extra position adds a word. A range's bitset
    is the difference of two cumulative bitsets over the sorted ranks.
    """
    words = np.arange(len(ranks) - (_WORD_BITS - 1) * n_words)
    n_below = np.bincount(ranks + 1, minlength=stop.max() + 1).cumsum()
    cumulative = np.zeros((len(ranks) + 1, len(words)), np.uint64)
    cumulative[n_below[ranks + 1][_BIT_NUMBERS * n_words + words], words] = _BIT_MASKS
    cumulative.cumsum(axis=0, out=cumulative)
    bitsets = cumulative.take(n_below[stop], axis=0)
    bitsets ^= cumulative.take(n_below[start], axis=0)
    return np.ascontiguousarray(bitsets.T)


def _count_matches(
    signal: np.ndarray, radius: float, lengths: range, probes: np.ndarray
) -> dict[int, np.ndarray]:
    """For each length, count the matches of every template of consecutive ``probes`` (indexes into the signal)."""
    rank, start, stop = _rank_ranges(signal, radius)
    start = start[probes]
    stop = stop[probes]
    max_length = lengths[-1]
    n_chunks = -(-len(signal) // _MAX_CHUNK_LENGTH)
    n_words = -(-len(signal) // (_WORD_BITS * n_chunks))
    chunk_size = _WORD_BITS * n_words
    # Pad with a sentinel rank that falls outside every range.
    padded = np.full(n_chunks * chunk_size + max_length, len(signal))
    padded[: len(signal)] = rank

    counts = {
        length: np.zeros(len(probes) - length + 1, np.int64) for length in lengths
    }
    for offset in range(0, len(signal), chunk_size):
        neighbors = _build_neighbor_bitsets(
            padded[offset : offset + chunk_size + max_length - 1], n_words, start, stop
        )
        matches = neighbors[:n_words]
        for lag in range(max_length):
            if lag:
                matches = matches[:, :-1] & neighbors[lag : lag + n_words, lag:]
            if lag + 1 in counts:
                counts[lag + 1] += np.bitwise_count(matches).sum(
                    axis=0, dtype=np.uint16
                )
    return counts


def entropies_of(
    signal: np.ndarray, orders: Sequence[int], radius_share: float
) -> list[float]:
    """Compute the approximate entropy of one signal for each of ``orders``."""
    if signal.min() == signal.max():
        return [0.0] * len(orders)
    lengths = range(min(orders), max(orders) + 2)
    counts = _count_matches(
        signal, radius_share * signal.std(ddof=1), lengths, np.arange(len(signal))
    )
    phi = {
        length: np.log(count / len(count)).sum() / len(count)
        for length, count in counts.items()
    }
    return [phi[order] - phi[order + 1] for order in orders]


def entropy_of(
    signal: np.ndarray, order: int = ORDER, radius_share: float = RADIUS_RATIO
) -> float:
    """Compute the approximate entropy of one signal."""
    return entropies_of(signal, [order], radius_share)[0]


def entropy_estimate_of(signal: np.ndarray, n_probes: int) -> float:
    """Estimate the approximate entropy of one signal by averaging over ``n_probes`` sampled templates."""
    n_templates = len(signal) - ORDER
    template_len = ORDER + 1
    if signal.min() == signal.max():
        return 0.0
    # Use stratified sampling, one template per equal segment; a fixed stride could alias with a periodic signal.
    edges = np.linspace(0, n_templates, min(n_probes, n_templates) + 1).astype(int)
    starts = np.random.default_rng(n_templates).integers(edges[:-1], edges[1:])
    # The last short template is not the prefix of a longer one, so it is probed separately.
    probes = np.append(
        starts[:, None] + np.arange(template_len), np.arange(n_templates, len(signal))
    )
    counts = _count_matches(
        signal, RADIUS_RATIO * signal.std(ddof=1), range(ORDER, ORDER + 2), probes
    )
    log_m, log_m1 = (
        np.log(count[::template_len] / (len(signal) - length + 1))
        for length, count in counts.items()
    )
    return (log_m[:-1].mean() * n_templates + log_m[-1]) / (
        n_templates + 1
    ) - log_m1.mean()


def approximate_entropy(
    signal: Column | str, order: int = ORDER, radius_share: float = RADIUS_RATIO
) -> Column:
    """Compute the approximate entropy of an array column without sampling. Returns 0 for a constant series."""
    return apply_signal_udf(entropy_of, "double", signal, lit(order), lit(radius_share))


def entropies_by_order(
    signal: Column | str, orders: Sequence[int], radius_share: Column
) -> Column:
    """Compute the approximate entropy for each of ``orders``, reusing comparisons across them."""
    return apply_signal_udf(
        entropies_of, "array<double>", signal, lit(list(orders)), radius_share
    )


def entropy_estimate(signal: Column | str, n_probes: int = 1024) -> Column:
    """Estimate the entropy in roughly linear time by matching ``n_probes`` templates against the whole signal.

    The result is exact for signals with at most ``n_probes`` templates, since all of them are probed.
    """
    return apply_signal_udf(entropy_estimate_of, "double", signal, lit(n_probes))
