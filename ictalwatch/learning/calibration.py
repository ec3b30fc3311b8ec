"""Per-channel logistic calibration that maps the indicator to a seizure probability.

The fit minimises the log loss plus the L2 penalty ``(intercept^2 + slope^2) / 2``. Each channel holds a fixed fraction
of the store, so its windows are never collected. A bounded-size histogram provides a close initial estimate, which
Newton steps over all windows refine to the exact solution, using one aggregation per step for all channels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count_if, expr, struct

from ictalwatch.functions.arrays import apply_signal_udf
from ictalwatch.operators import evaluation, scores
from ictalwatch.operators.layout import join_salted
from ictalwatch.operators.sequences import magnitude_block
from ictalwatch.session import materialize

# Newton's method converges quadratically, so the error is negligible once no logit changes by more than this.
_STEP_TOLERANCE = 1e-4


def _fit_histogram(
    score: np.ndarray, is_positive: list[bool], count: list[int]
) -> tuple[float, float]:
    """Fit a logistic curve to one channel's histogram using Newton's method with backtracking line search."""
    design_matrix = np.stack([np.ones(len(score)), score])
    labels = np.array(is_positive)
    weights = np.array(count)

    def compute_loss(coefs: np.ndarray) -> float:
        margin = np.where(labels, 1, -1) * (coefs[0] + coefs[1] * score)
        return (weights * np.logaddexp(0, -margin)).sum() + coefs @ coefs / 2

    coefs = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -coefs[0] - coefs[1] * score))
        hessian = np.einsum(
            "in,jn,n->ij", design_matrix, design_matrix, weights * probs * (1 - probs)
        ) + np.eye(2)
        step = np.linalg.pinv(hessian) @ (
            (design_matrix * weights * (probs - labels)).sum(axis=1) + coefs
        )
        current_loss = compute_loss(coefs)
        next_coefs = next(
            (
                candidate
                for k in range(30)
                if compute_loss(candidate := coefs - step / 2**k) < current_loss
            ),
            None,
        )
        if next_coefs is None:
            return coefs[0], coefs[1]
        coefs = next_coefs


def _fit_initial_curves(windows: DataFrame, bins_per_doubling: int) -> DataFrame:
    """Return the initial state per channel: a ``curve`` (intercept ``a``, slope ``b``) fitted to its histogram."""
    bins = windows.groupBy(
        "channel", "is_positive", magnitude_block("score", bins_per_doubling)
    ).agg(avg("score").alias("score"), F.count("*").alias("count"))
    histograms = bins.groupBy("channel").agg(
        collect_list(struct("score", "is_positive", "count")).alias("bins")
    )
    curve = apply_signal_udf(
        _fit_histogram,
        "struct<a: double, b: double>",
        "bins.score",
        "bins.is_positive",
        "bins.count",
    )
    return histograms.select("channel", curve.alias("curve")).selectExpr(
        "channel",
        "curve",
        "curve AS best",
        "double('Infinity') AS best_loss",
        "false AS settled",
    )


def _newton_step(windows: DataFrame, state: DataFrame) -> DataFrame:
    """Apply one Newton step to each ``curve``, or backtrack halfway to ``best`` if the loss increased."""
    margin = "IF(is_positive, 1, -1) * (curve.a + curve.b * score)"
    log_loss = "greatest(-margin, 0) + log1p(exp(-abs(margin)))"
    # Aggregate the loss, and its gradient g and Hessian h with respect to intercept a and slope b.
    loss_stats = (
        join_salted(windows, state, ["channel"], by="score")
        .selectExpr("*", "double(score) AS x", f"{margin} AS margin")
        .selectExpr("*", "1 / (1 + exp(margin)) AS miss")
        .selectExpr(
            "*", "IF(is_positive, -miss, miss) AS error", "miss * (1 - miss) AS weight"
        )
        .groupBy(state.columns)
        .agg(
            expr(f"sum({log_loss}) + (pow(curve.a, 2) + pow(curve.b, 2)) / 2 AS loss"),
            expr("sum(error) + curve.a AS g_a"),
            expr("sum(error * x) + curve.b AS g_b"),
            expr("sum(weight) + 1 AS h_aa"),
            expr("sum(weight * x) AS h_ab"),
            expr("sum(weight * x * x) + 1 AS h_bb"),
        )
    )
    # The L2 penalty guarantees a determinant of at least 1.
    determinant = "greatest(h_aa * h_bb - h_ab * h_ab, 1)"
    steps = loss_stats.selectExpr(
        "*",
        "loss <= best_loss * (1 + 1e-12) AS improved",
        f"(h_bb * g_a - h_ab * g_b) / {determinant} AS step_a",
        f"(h_aa * g_b - h_ab * g_a) / {determinant} AS step_b",
    )
    return steps.selectExpr(
        "channel",
        """IF(improved, struct(curve.a - step_a AS a, curve.b - step_b AS b),
            struct((curve.a + best.a) / 2 AS a, (curve.b + best.b) / 2 AS b)) AS curve""",
        "IF(improved, curve, best) AS best",
        "IF(improved, loss, best_loss) AS best_loss",
        f"improved AND abs(step_a) + abs(step_b) * greatest(sqrt(h_bb / h_aa), 1) < {_STEP_TOLERANCE}D AS settled",
    )


def fit_curves(
    windows: DataFrame, bins_per_doubling: int = 256, max_iterations: int = 200
) -> DataFrame:
    """Fit an ``intercept`` and ``slope`` per ``channel`` from the ``score`` and ``is_positive`` columns."""
    state = materialize(_fit_initial_curves(windows, bins_per_doubling))
    for _ in range(max_iterations):
        state = materialize(
            _newton_step(windows, state.filter("NOT settled")).unionByName(
                state.filter("settled")
            )
        )
        if state.filter("NOT settled").isEmpty():
            return state.selectExpr(
                "channel", "curve.a AS intercept", "curve.b AS slope"
            )
    raise ArithmeticError(f"the calibration didn't converge in {max_iterations} steps")


def calibrate_channels(analysis: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Fit one calibration curve per channel across all subjects, and include scored and positive window counts."""
    labelled = evaluation.with_label(
        scores.get_scored_windows(analysis), analysis, annotations_df
    )
    windows = materialize(labelled.select("channel", "score", "is_positive"))
    counts = windows.groupBy("channel").agg(
        F.count("*").alias("n_scored"), count_if("is_positive").alias("n_positive")
    )
    return counts.join(fit_curves(windows), "channel")
