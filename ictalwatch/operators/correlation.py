"""Pairwise correlation of abnormality scores between a subject's channels.

To avoid a self-join on scores, each subject-hour is reduced to partial statistics per channel pair, which are then
merged (Chan, Golub and LeVeque 1979). This distributes the work even for a subject with years of data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ictalwatch.functions import clock
from ictalwatch.operators.scores import get_scored_windows

_PAIR_KEY = ("subject_id", "channel_a", "channel_b")
_STAT_COLUMNS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")
_HOUR_SCHEMA = ", ".join(
    [
        *(f"{name} STRING" for name in _PAIR_KEY),
        "n BIGINT",
        *(f"{name} DOUBLE" for name in _STAT_COLUMNS),
    ]
)
_VALUES_PER_STEP = 1 << 16


def _centred_sums(a: np.ndarray, b: np.ndarray, common_mask: np.ndarray) -> np.ndarray:
    """Compute ``_STAT_COLUMNS`` for pairs of score rows over their common timestamps.

    Summing identical 32-bit scores is exact, so a constant series has an exact mean and a sum of squares of exactly 0.
    """
    n = common_mask.sum(axis=1)
    mean_a = (a * common_mask).sum(axis=1) / n
    mean_b = (b * common_mask).sum(axis=1) / n
    a = (a - mean_a[:, None]) * common_mask
    b = (b - mean_b[:, None]) * common_mask
    return np.stack([mean_a, mean_b, np.vecdot(a, a), np.vecdot(b, b), np.vecdot(a, b)])


def _summarise_hour(hour: pa.Table) -> pa.Table:
    """Compute partial statistics for each channel pair that shares a scored timestamp in one subject-hour."""
    channels = hour["channel"].unique().sort()
    times, time_idx = np.unique(hour["ingest_time"].to_numpy(), return_inverse=True)
    indices = pc.index_in(hour["channel"], channels).to_numpy(), time_idx
    scores = np.zeros((len(channels), len(times)))
    is_scored = np.zeros((len(channels), len(times)))
    scores[indices], is_scored[indices] = hour["score"].to_numpy(), 1

    n_common = np.triu(is_scored @ is_scored.T, 1).astype(np.int64)
    idx_a, idx_b = np.nonzero(n_common)
    chunks = np.array_split(
        np.stack([idx_a, idx_b]),
        1 + len(idx_a) * len(times) // _VALUES_PER_STEP,
        axis=1,
    )
    stats = np.hstack(
        [
            _centred_sums(scores[a], scores[b], is_scored[a] * is_scored[b])
            for a, b in chunks
        ]
    )
    pair_keys = [
        pa.repeat(hour["subject_id"][0], len(idx_a)),
        channels.take(idx_a),
        channels.take(idx_b),
    ]
    return pa.table(
        [*pair_keys, n_common[idx_a, idx_b], *stats], [*_PAIR_KEY, "n", *_STAT_COLUMNS]
    )


def channel_correlation(analysis: DataFrame, min_common: int = 10) -> DataFrame:
    """Compute the Pearson correlation per subject for channel pairs sharing at least ``min_common`` scored timestamps.

    The correlation is null if either channel is constant over the common timestamps.
    """
    hourly_stats = (
        get_scored_windows(analysis)
        .withColumn("block", clock.time_block("ingest_time"))
        .groupBy("subject_id", "block")
        .applyInArrow(_summarise_hour, _HOUR_SCHEMA)
    )
    over_pair = f"OVER (PARTITION BY {', '.join(_PAIR_KEY)})"
    shifts = (
        f"mean_{side} - sum(n * mean_{side}) {over_pair} / sum(n) {over_pair} AS shift_{side}"
        for side in "ab"
    )
    both_vary = " AND ".join(
        f"(sum(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side}))"
        for side in "ab"
    )
    correlation_sql = f"""CASE WHEN {both_vary} THEN sum(products + n * shift_a * shift_b)
        / sqrt(sum(squares_a + n * shift_a * shift_a) * sum(squares_b + n * shift_b * shift_b)) END"""
    return (
        hourly_stats.selectExpr("*", *shifts)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n").alias("n_common"), expr(correlation_sql).alias("correlation"))
        .filter(col("n_common") >= min_common)
    )
