"""Observer shift coverage and alert routing. Shifts are half-open intervals [start, end); a null end means ongoing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, min_by, when

from ictalwatch.operators import scores, spans
from ictalwatch.operators.sequences import sessionize, with_run_start
from ictalwatch.schemas import SERIES, WINDOW_KEY
from ictalwatch.session import materialize
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing

_IS_ON_DUTY = (
    "shift_start <= ingest_time AND (shift_end IS NULL OR ingest_time < shift_end)"
)


def _split_shifts_into_blocks(shifts: DataFrame, events: DataFrame) -> DataFrame:
    """Split shifts into hourly blocks, limited to the monitored periods in ``events``."""
    # Among an observer's shifts with the same end, such as open-ended ones, the earliest contains all the others.
    merged_shifts = shifts.groupBy("subject_id", "observer_id", "shift_end").agg(
        F.min("shift_start").alias("shift_start")
    )
    return spans.split_into_blocks(
        merged_shifts, "shift_start", "shift_end", spans.get_monitored_periods(events)
    )


def with_observers(events: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return each distinct row once per ``observer_id`` on duty for its subject at its ``ingest_time``."""
    joined = spans.join_spans(
        events, _split_shifts_into_blocks(shifts, events), _IS_ON_DUTY
    )
    return joined.select("observer_id", *events.columns).distinct()


def build_shift_dashboards(
    analysis: DataFrame, shifts: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute counts and peak and latest scores per shift and channel, from rows with an ``instr_time`` in the shift.

    Those rows are deduplicated to the maximum score per window. Ties for the peak resolve to the earliest window.
    """
    window_rows = analysis.filter("ingest_time IS NOT NULL")
    blocks = spans.split_into_blocks(
        shifts,
        "shift_start",
        "shift_end",
        spans.get_monitored_periods(window_rows, "instr_time"),
    )
    in_shift = (
        "shift_start <= instr_time AND (shift_end IS NULL OR instr_time < shift_end)"
    )
    group_keys = ["shift_id", "observer_id", *SERIES]
    return (
        spans.join_spans(window_rows, materialize(blocks), in_shift, time="instr_time")
        .groupBy(*group_keys, "ingest_time")
        .agg(F.max("abnormality_indicator").alias("score"))
        .withColumn("scored_at", when(col("score").isNotNull(), col("ingest_time")))
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_windows"),
            count("score").alias("n_scored"),
            count_if(col("score") > threshold).alias("n_alerts"),
            F.max("score").alias("peak_score"),
            expr(
                "min_by(scored_at, struct(-score, scored_at)) FILTER (WHERE score IS NOT NULL) AS peak_time"
            ),
            max_by("score", "scored_at").alias("last_score"),
            F.max("scored_at").alias("last_time"),
        )
    )


def route_episodes_to_observers(
    alerts: DataFrame, shifts: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Return one row per episode and on-duty observer, with the time and score of the first alert they cover.

    Observers whose shift starts mid-episode are also notified. An episode with no coverage gets one row with a null
    ``observer_id``.
    """
    episode_keys = [*SERIES, "first_alert"]
    alert_runs = with_run_start(
        alerts.select(*WINDOW_KEY, "score"), SERIES, "ingest_time", windowing.hop_s
    )
    episode_alerts = alert_runs.withColumnRenamed("run_start", "first_alert")
    notifications = (
        spans.join_spans(
            episode_alerts, _split_shifts_into_blocks(shifts, alerts), _IS_ON_DUTY
        )
        .groupBy(*episode_keys, "observer_id")
        .agg(
            F.min("ingest_time").alias("notify_time"),
            min_by("score", "ingest_time").alias("score"),
        )
    )
    return (
        episode_alerts.filter("ingest_time = first_alert")
        .select(episode_keys)
        .join(notifications, episode_keys, "left")
    )


def unwatched_periods(
    analysis: DataFrame,
    shifts: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Find coverage gaps: runs of consecutive timestamps at which a subject was scored with no observer on duty.

    ``n_alerting`` counts the timestamps in each run that had an alert with no recipient.
    """
    coverage = _split_shifts_into_blocks(
        shifts.withColumn("observer_id", lit(0)), analysis
    )
    uncovered = spans.join_spans(
        scores.get_max_scores_across_channels(analysis),
        coverage,
        _IS_ON_DUTY,
        "left_anti",
    )
    metrics = uncovered.withColumns(
        {
            "n_moments": lit(1),
            "n_alerting": (col("score") > threshold).cast("int"),
            "peak_score": col("score"),
        }
    )
    aggregations = {"n_moments": F.sum, "n_alerting": F.sum, "peak_score": F.max}
    return sessionize(
        metrics, ["subject_id"], "ingest_time", windowing.hop_s, **aggregations
    )
