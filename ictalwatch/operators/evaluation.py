"""Evaluation of alerts against clinicians' seizure annotations (notes).

A note is valid if it ends after its onset. A window, per channel or aggregated across channels, is *positive* if it
overlaps a valid note for its subject: it ends after the onset and less than one window length after the note's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from ictalwatch.functions import clock
from ictalwatch.operators import alerts, scores, spans
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing

_IS_VALID_NOTE = "end_time > onset_time"


def _seizure_blocks(
    notes: DataFrame, analysis: DataFrame, windowing: Windowing
) -> DataFrame:
    """Return the distinct intervals of positive windows (``onset_time`` to ``fade_time``), split into time blocks."""
    seizures = (
        notes.filter(_IS_VALID_NOTE)
        .select("subject_id", "onset_time", "end_time")
        .distinct()
    )
    seizures = seizures.withColumn(
        "fade_time", col("end_time") + clock.seconds(windowing.size_s)
    )
    return spans.split_into_blocks(
        seizures, "onset_time", "fade_time", spans.get_monitored_periods(analysis)
    )


def _with_overlap(
    df: DataFrame, seizure_blocks: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Add ``is_positive``: whether a row's interval overlaps any seizure in its ``block``. Never duplicates rows."""
    overlapping = seizure_blocks.filter(
        (col("subject_id") == col("judged.subject_id").outer())
        & (col("block") == col("judged.block").outer())
        & (col("onset_time") < col(f"judged.{end_col}").outer())
        & (col("fade_time") > col(f"judged.{start_col}").outer())
    )
    return (
        df.alias("judged")
        .select("*", overlapping.exists().alias("is_positive"))
        .drop("block")
    )


def with_label(
    df: DataFrame,
    analysis: DataFrame,
    notes: DataFrame,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Add the ``is_positive`` label to per-channel or cross-channel windows derived from ``analysis``."""
    with_block = df.withColumn("block", clock.time_block("ingest_time"))
    return _with_overlap(
        with_block,
        _seizure_blocks(notes, analysis, windowing),
        "ingest_time",
        "ingest_time",
    )


def detection_latency(
    analysis: DataFrame,
    notes: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Return each note's detection outcome, first alerting channel and latency from onset."""
    is_alert = col("score") > threshold
    first_alert = F.min(when(is_alert, struct("ingest_time", -col("score"), "channel")))
    seizure_key = ["subject_id", "onset_time", "end_time"]
    overlapping = spans.join_spans(
        scores.get_scored_windows(analysis),
        _seizure_blocks(notes, analysis, windowing),
        "onset_time < ingest_time AND ingest_time < fade_time",
    )
    seizure_stats = overlapping.groupBy(seizure_key).agg(
        count("*").alias("scored"),
        count_if(is_alert).alias("alerting"),
        first_alert.alias("first"),
    )
    latency_us = clock.micros_between("onset_time", "first.ingest_time")
    outcome_sql = "CASE WHEN scored IS NULL THEN 'unmonitored' WHEN alerting = 0 THEN 'missed' ELSE 'detected' END"
    return (
        notes.filter(_IS_VALID_NOTE)
        .join(seizure_stats, seizure_key, "left")
        .withColumn("latency_seconds", latency_us / clock.MICROS_PER_SECOND)
        .selectExpr(
            "note_id",
            "subject_id",
            "coalesce(scored, 0) AS n_scored",
            "coalesce(alerting, 0) AS n_alerts",
            f"{outcome_sql} AS outcome",
            "first.channel AS first_channel",
            "latency_seconds",
        )
    )


def false_alarm_rate(
    analysis: DataFrame,
    notes: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Compute each subject's false alarms (multi-channel events overlapping no noted seizure) per monitored hour."""
    events = alerts.detect_multi_channel_events(
        alerts.threshold_alerts(analysis, threshold), windowing=windowing
    )
    event_blocks = events.withColumn(
        "block", spans.explode_hour_blocks("first_alert", "last_alert")
    )
    event_labels = (
        _with_overlap(
            event_blocks,
            _seizure_blocks(notes, analysis, windowing),
            "first_alert",
            "last_alert",
        )
        .groupBy("subject_id", "first_alert")
        .agg(bool_or("is_positive").alias("is_true"))
    )
    # Score rows have a null ``is_true`` after the union, so one aggregation can count scores and events separately.
    combined = (
        scores.get_max_scores_across_channels(analysis)
        .select("subject_id", "ingest_time")
        .unionByName(event_labels, allowMissingColumns=True)
    )
    totals = combined.groupBy("subject_id").agg(
        (count("ingest_time") * windowing.hop_s / clock.HOUR_S).alias(
            "monitored_hours"
        ),
        count("is_true").alias("n_events"),
        count_if(~col("is_true")).alias("n_false"),
    )
    return totals.withColumn("false_per_hour", col("n_false") / col("monitored_hours"))


def threshold_sweep(
    analysis: DataFrame,
    notes: DataFrame,
    percents: range = range(0, 101, 5),
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Compute the confusion matrix of cross-channel maximum scores at each threshold, in a single pass."""
    matrices_sql = ", ".join(
        f"""struct({percent} AS threshold_percent,
            count_if(is_positive AND score > {percent} / 100) AS true_pos,
            count_if(NOT is_positive AND score > {percent} / 100) AS false_pos)"""
        for percent in percents
    )
    return (
        with_label(
            scores.get_max_scores_across_channels(analysis), analysis, notes, windowing
        )
        .selectExpr(
            "count_if(is_positive) AS positives",
            "count_if(NOT is_positive) AS negatives",
            f"array({matrices_sql}) AS sweep",
        )
        .selectExpr("positives", "negatives", "inline_outer(sweep)")
        .selectExpr(
            "threshold_percent",
            "true_pos",
            "false_pos",
            "positives - true_pos AS false_neg",
            "negatives - false_pos AS true_neg",
            "try_divide(true_pos, positives) AS sensitivity",
            "try_divide(negatives - false_pos, negatives) AS specificity",
        )
    )
