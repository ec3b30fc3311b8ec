"""Per-subject alert thresholds learned from stored scores and reviewed seizures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ictalwatch.operators import evaluation, scores
from ictalwatch.operators.sequences import magnitude_block, with_running_sum


def fit_subject_thresholds(analysis: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Find the threshold that maximises sensitivity plus specificity (Youden's J) for each subject with both classes.

    Every distinct score is a candidate. Sums are compared as exact integers, and ties go to the highest threshold.
    """
    candidates = (
        evaluation.with_label(
            scores.get_max_scores_across_channels(analysis), analysis, annotations_df
        )
        .groupBy("subject_id", "score")
        .agg(
            expr("count_if(is_positive) AS positive"),
            expr("count_if(NOT is_positive) AS negative"),
        )
    )
    class_counts = {"positive": col("positive"), "negative": col("negative")}
    confusion_counts = (
        with_running_sum(
            candidates,
            ["subject_id"],
            "score",
            magnitude_block("score", 4),
            **class_counts,
        )
        .filter("positive_total > 0 AND negative_total > 0")
        .selectExpr(
            "subject_id",
            "score",
            "positive_total AS n_positive",
            "negative_total AS n_negative",
            "positive_total - positive_before - positive AS true_pos",
            "negative_before + negative AS true_neg",
        )
    )
    objective = "CAST(true_pos AS DECIMAL(18, 0)) * n_negative + CAST(true_neg AS DECIMAL(18, 0)) * n_positive"
    return (
        confusion_counts.groupBy("subject_id", "n_positive", "n_negative")
        .agg(expr(f"max(struct({objective}, score, true_pos, true_neg)) AS best"))
        .selectExpr(
            "subject_id",
            "n_positive",
            "n_negative",
            "best.score AS threshold",
            "best.true_pos / n_positive AS sensitivity",
            "best.true_neg / n_negative AS specificity",
        )
    )
