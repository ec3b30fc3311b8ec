"""Unsupervised estimation of each series' resting baseline by iterative sigma clipping.

A series is never collected in full. Spark aggregates it into exact sums and its lower and upper tails, and a task runs
as many clipping passes as those tails allow. This nearly always converges; otherwise the remaining scores are
aggregated again. Integer arithmetic ensures that a score exactly on a bound is kept, regardless of summation order.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ictalwatch.operators import scores
from ictalwatch.operators.layout import join_salted, flatten_struct_once
from ictalwatch.schemas import SERIES
from ictalwatch.session import materialize

# Fixed-point scale: every 32-bit float is an integer multiple of 2 ** -_SCALE_BITS.
_SCALE_BITS = 176
_CLIPPING_STATE_SCHEMA = "n_kept BIGINT, n_passes INT, low DOUBLE, high DOUBLE, resting_mean DOUBLE, resting_stddev DOUBLE"


class _ClippingState(NamedTuple):
    """Sigma-clipping state. Scores in ``[low, high]`` are kept; count, mean and stddev are None until convergence."""

    n_kept: int | None
    n_passes: int
    low: float
    high: float
    resting_mean: float | None = None
    resting_stddev: float | None = None


def compute_resting_baselines(
    analysis: DataFrame,
    n_sigmas: float = 3.0,
    min_scores: int = 10,
    tail_length: int = 1000,
) -> DataFrame:
    """Compute sigma-clipped statistics per series, and a threshold ``n_sigmas`` standard deviations above the mean.

    ``tail_length`` is the number of distinct scores from each tail passed to a task. It doesn't affect the result.
    """
    if n_sigmas < 1:
        raise ValueError(
            "below one standard deviation, a pass could discard every score"
        )
    state_schema = StructType.fromDDL(_CLIPPING_STATE_SCHEMA)
    arrow_type = to_arrow_type(state_schema)

    def clip_batch(
        sums: pa.Array, tail_scores: pa.Array, tail_counts: pa.Array
    ) -> pa.Array:
        tails = (
            dict(zip(*(field.values.to_numpy().tolist() for field in row)))
            for row in zip(tail_scores, tail_counts)
        )
        return pa.array(
            [
                _sigma_clip(series_sums.as_py(), series_tails, Fraction(n_sigmas))
                for series_sums, series_tails in zip(sums, tails)
            ],
            arrow_type,
        )

    clipping_state = arrow_udf(clip_batch, state_schema)(
        "sums", col("tails.score"), col("tails.n")
    )
    grouped_scores = scores.get_scored_windows(analysis).groupBy(
        *SERIES, col("score").cast("double").alias("score")
    )
    score_counts = grouped_scores.agg(F.count("*").alias("n"))
    iteration_results = []
    while True:
        score_counts = materialize(score_counts)
        iteration_results.append(
            materialize(
                flatten_struct_once(
                    _summarise_series(score_counts, tail_length),
                    clipping_state,
                    [*SERIES, "n_scored"],
                )
            )
        )
        unconverged = (
            iteration_results[-1].where("n_kept IS NULL").select(*SERIES, "low", "high")
        )
        if unconverged.isEmpty():
            break
        with_bounds = join_salted(score_counts, unconverged, SERIES, by="score")
        score_counts = with_bounds.where("score BETWEEN low AND high").select(
            score_counts.columns
        )

    baselines = (
        reduce(DataFrame.union, iteration_results)
        .groupBy(*SERIES)
        .agg(
            *(F.max(name).alias(name) for name in ("n_scored", "n_kept")),
            F.sum("n_passes").cast("int").alias("n_rounds"),
            *(F.max(name).alias(name) for name in ("resting_mean", "resting_stddev")),
        )
    )
    threshold = col("resting_mean") + n_sigmas * col("resting_stddev")
    return baselines.where(col("n_scored") >= min_scores).withColumn(
        "suggested_threshold", threshold
    )


def _summarise_series(score_counts: DataFrame, tail_length: int) -> DataFrame:
    """Aggregate each series into its sorted ``tails`` and the integer ``sums`` of its scores per binary exponent."""
    partial_sums_sql = "struct(exponent, sum(n) AS n, sum(whole * n) AS total, sum(whole * whole * n) AS squares)"
    sums = (
        score_counts.selectExpr(
            "*", "int(coalesce(floor(log2(abs(score))), 0)) - 25 AS exponent"
        )
        .selectExpr("*", "CAST(score / power(2, exponent) AS DECIMAL(9, 0)) AS whole")
        .groupBy(*SERIES, "exponent")
        .agg(expr(partial_sums_sql).alias("part"))
    )
    lower_tail, upper_tail = (
        score_counts.withColumn(
            "place",
            row_number().over(Window.partitionBy(*SERIES).orderBy(sort_order("score"))),
        )
        .where(col("place") <= tail_length)
        .select(*SERIES, struct("score", "n").alias("tail"))
        for sort_order in (asc, desc)
    )
    return (
        sums.unionByName(lower_tail.union(upper_tail), allowMissingColumns=True)
        .groupBy(*SERIES)
        .agg(
            F.sum("part.n").alias("n_scored"),
            collect_list("part").alias("sums"),
            sort_array(collect_list("tail")).alias("tails"),
        )
    )


def _sigma_clip(
    sums: list[dict], tails: dict[float, int], n_sigmas: Fraction
) -> _ClippingState:
    """Clip outliers until convergence, or until a bound moves past the scores available in ``tails``."""
    n = sum(part["n"] for part in sums)
    total = sum(int(part["total"]) << part["exponent"] + _SCALE_BITS for part in sums)
    sum_squares = sum(
        int(part["squares"]) << 2 * (part["exponent"] + _SCALE_BITS) for part in sums
    )
    midpoint = len(tails) // 2
    tail_cutoffs = (
        list(tails)[midpoint - 1 : midpoint + 1] if sum(tails.values()) < n else []
    )
    n_passes, low, high = 0, -math.inf, math.inf
    while True:
        variance = Fraction(n * sum_squares - total**2, n * max(n - 1, 1))
        half_width = math.isqrt(math.floor((n * n_sigmas) ** 2 * variance))
        low = max(
            low, -_floor_to_double(Fraction(half_width - total, n << _SCALE_BITS))
        )
        high = min(
            high, _floor_to_double(Fraction(half_width + total, n << _SCALE_BITS))
        )
        outliers = [score for score in tails if not low <= score <= high]
        if not outliers:
            return _ClippingState(
                n,
                n_passes,
                low,
                high,
                total / (n << _SCALE_BITS),
                math.sqrt(variance / 4**_SCALE_BITS),
            )
        n_passes += 1
        if not all(low <= score <= high for score in tail_cutoffs):
            return _ClippingState(None, n_passes, low, high)
        for score in outliers:
            count = tails.pop(score)
            scaled_score = int(math.ldexp(score, _SCALE_BITS))
            n = n - count
            total = total - count * scaled_score
            sum_squares = sum_squares - count * scaled_score**2


def _floor_to_double(value: Fraction) -> float:
    nearest = float(value)
    return nearest if nearest <= value else math.nextafter(nearest, -math.inf)
