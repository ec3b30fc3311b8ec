"""Derive alerts from scores, group them into episodes and events, and extract the underlying signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.operators import messages, panes
from ictalwatch.operators.sequences import detect_changes, sessionize
from ictalwatch.schemas import SERIES, WINDOW_KEY
from ictalwatch.session import materialize
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing


def threshold_alerts(
    analysis: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one alert per window scoring strictly above the threshold. The filter is pushed down to the scan."""
    above_threshold = analysis.filter(
        (col("abnormality_indicator") > threshold) & col("ingest_time").isNotNull()
    )
    return (
        above_threshold.groupBy(*WINDOW_KEY)
        .agg(F.max(struct("abnormality_indicator", "instr_time")).alias("best"))
        .selectExpr(
            *WINDOW_KEY, "best.instr_time", "best.abnormality_indicator AS score"
        )
    )


def subject_alerts(scores: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return one alert per subject and timestamp where any channel's newly scored window exceeds the threshold."""
    score = col("abnormality_indicator")
    return (
        scores.filter(score.isNotNull())
        .groupBy("subject_id", "ingest_time")
        .agg(
            count("*").cast("int").alias("n_scored"),
            count_if(score > threshold).cast("int").alias("n_alerting"),
            min_by("channel", struct(-score, "channel")).alias("peak_channel"),
            F.max(score).alias("peak_indicator"),
        )
        .filter("n_alerting > 0")
    )


def alert_state(threshold: float = ALERT_THRESHOLD) -> Column:
    """Map a window's ``score`` to its alert state."""
    return (
        when(col("score").isNull(), "no_data")
        .when(col("score") > threshold, "alerting")
        .otherwise("ok")
    )


def find_state_transitions(states: DataFrame) -> DataFrame:
    """Return the first window of each series and every window whose ``state`` differs from the previous one."""
    transitions = detect_changes(states, SERIES, "ingest_time", "state")
    return transitions.selectExpr(
        *WINDOW_KEY, "previous AS old_state", "state AS new_state", "score"
    )


def merge_alerts_into_episodes(
    alerts: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Merge each series' alerts in consecutive windows. A non-alerting, unscored or missing window ends an episode."""
    alert_metrics = alerts.selectExpr(
        *WINDOW_KEY,
        "1 AS n_alerts",
        "struct(-score AS rank, ingest_time, score) AS peak",
    )
    return sessionize(
        alert_metrics,
        SERIES,
        "ingest_time",
        windowing.hop_s,
        n_alerts=F.sum,
        peak=F.min,
    ).selectExpr(
        *SERIES,
        "first_time AS first_alert",
        "last_time AS last_alert",
        "n_alerts",
        "peak.score AS peak_score",
        "peak.ingest_time AS peak_time",
    )


def _collect_array_union(arrays: str) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def detect_multi_channel_events(
    alerts: DataFrame, min_channels: int = 3, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Detect potential seizures by sessionizing timestamps at which at least ``min_channels`` channels alert.

    Consecutive timestamps in an event are at most one window length apart.
    """
    concurrent_alerts = (
        alerts.groupBy("subject_id", "ingest_time")
        .agg(
            collect_list("channel").alias("channels"),
            F.max("score").alias("score"),
            lit(1).alias("n_moments"),
        )
        .filter(F.size("channels") >= min_channels)
    )
    aggregations = {
        "n_moments": F.sum,
        "channels": _collect_array_union,
        "score": F.max,
    }
    return sessionize(
        concurrent_alerts,
        ["subject_id"],
        "ingest_time",
        windowing.size_s,
        **aggregations,
    ).selectExpr(
        "subject_id",
        "first_time AS first_alert",
        "last_time AS last_alert",
        "n_moments",
        "size(channels) AS n_channels",
        "score AS peak_score",
    )


def extract_evidence_clips(
    scores: DataFrame,
    records: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Extract the raw signal for newly scored windows that alert. Overlapping or adjacent windows share one clip.

    Only log ``records`` within the clips' time ranges are decoded. Samples are sorted within each pane, then
    concatenated into one voltage array per clip.
    """
    size = clock.seconds(windowing.size_s)
    hop = clock.seconds(windowing.hop_s)
    alerts = scores.filter(col("abnormality_indicator") > threshold).selectExpr(
        *WINDOW_KEY, "1 AS n_alerts", "abnormality_indicator AS peak_indicator"
    )
    clips = sessionize(
        alerts,
        SERIES,
        "ingest_time",
        windowing.size_s,
        n_alerts=F.sum,
        peak_indicator=F.max,
    ).select(
        *SERIES,
        (col("first_time") - size).alias("clip_start"),
        col("last_time").alias("clip_end"),
        col("n_alerts").cast("int"),
        "peak_indicator",
    )
    clip_panes = clips.withColumn(
        "pane_end", explode(sequence(col("clip_start") + hop, "clip_end", hop))
    )
    samples = messages.decode_panes(records, materialize(clip_panes), windowing.hop_s)
    # Instrument-time panes never overlap, so concatenating them preserves sample order.
    sorted_panes = panes.aggregate_by_instrument_time(
        samples.drop("pane_end"), clips.columns, panes.LOGGED_FIELDS, windowing.hop_s
    )
    pane_voltages = sort_array(collect_list(struct("pane_end", "samples.voltage")))
    return sorted_panes.groupBy(clips.columns).agg(
        flatten(pane_voltages["voltage"]).alias("voltages")
    )
