"""Detection of records that reached the broker too late for the streaming job, and their impact on scores.

Offsets define arrival order within a partition. A record's ``mark`` is the partition's watermark when it arrived:
the maximum preceding broker time minus the watermark delay. The record misses any of its windows that end at or
before that watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    size,
)

from ictalwatch.functions import clock
from ictalwatch.operators import messages, panes, windows
from ictalwatch.operators.layout import flatten_struct_once
from ictalwatch.operators.sequences import with_running_max
from ictalwatch.schemas import RECORD_KEY, SERIES
from ictalwatch.session import materialize
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing

# Offsets are sorted in blocks of about a quarter of a million.
_OFFSET_BLOCK_BITS = 18


def with_max_preceding_time(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``latest_before``: the maximum ``time_col`` over the topic partition's preceding rows (null if none)."""
    block = shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    return with_running_max(
        df, ["topic_partition"], "msg_offset", block, latest=col(time_col)
    ).drop("latest_total")


def _get_arrival_times(records: DataFrame) -> DataFrame:
    return with_max_preceding_time(
        records.select(*RECORD_KEY, "broker_time"), "broker_time"
    )


def _count_missed_windows(windowing: Windowing) -> Column:
    """Count a late record's windows that end at or before its watermark (``mark``)."""
    since_pane_start_us = clock.micros_between(
        clock.floor_time("broker_time", windowing.hop_s), "mark"
    )
    hops = floor(since_pane_start_us / (windowing.hop_s * clock.MICROS_PER_SECOND))
    return least(hops, lit(windowing.overlap)).cast("int")


def get_late_record_watermarks(
    records: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Return the key, ``broker_time`` and ``mark`` of records whose broker time is before their watermark."""
    watermark = col("latest_before") - clock.seconds(windowing.watermark_s)
    return (
        _get_arrival_times(records)
        .select(*RECORD_KEY, "broker_time", watermark.alias("mark"))
        .filter("broker_time < mark")
    )


def find_late_records(
    records: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Find records that arrived behind their partition's watermark, with their lateness and missed window count."""
    return get_late_record_watermarks(records, windowing).select(
        *RECORD_KEY,
        "broker_time",
        F.round(clock.micros_between("broker_time", "mark") / 1000)
        .cast("bigint")
        .alias("late_ms"),
        _count_missed_windows(windowing).alias("windows_missed"),
    )


def watermark_sweep(
    records: DataFrame,
    delays_s: Sequence[int] = (0, 1, 2, 4, 8, 16, 32, 64),
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Count the records that would be late, miss a window or miss all their windows at each watermark delay."""
    delay = explode(lit(list(delays_s))).alias("watermark_s")
    late_records = (
        _get_arrival_times(records)
        .filter("broker_time < latest_before")
        .select("*", delay)
        .withColumn(
            "mark", col("latest_before") - col("watermark_s") * clock.seconds(1)
        )
        .filter("broker_time < mark")
        .select("watermark_s", _count_missed_windows(windowing).alias("missed"))
    )
    all_delays = records.sparkSession.range(1).select(delay)
    return (
        late_records.unionByName(all_delays, allowMissingColumns=True)
        .groupBy("watermark_s")
        .agg(
            count("missed").alias("n_late"),
            count_if(col("missed") > 0).alias("n_missing_a_window"),
            count_if(col("missed") == windowing.overlap).alias("n_lost"),
        )
    )


def compute_score_drift(
    records: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Score the windows that late samples missed, both with (``full_``) and without (``live_``) those samples.

    As in the streaming job, only decodable samples advance the watermark. ``alert_lost`` is true when only the full
    window alerts. Every record is validated once, but only late samples and their neighbours in time are aggregated.
    """
    undecodable_keys = materialize(
        messages.find_undecodable_records(records).select(*RECORD_KEY)
    )
    watermarks = get_late_record_watermarks(
        records.join(undecodable_keys, list(RECORD_KEY), "left_anti"), windowing
    )
    missed_records = materialize(
        watermarks.filter(_count_missed_windows(windowing) > 0).drop("broker_time")
    )
    late_samples = messages.decode(
        records.join(missed_records, list(RECORD_KEY), "left_semi")
    )

    hop = clock.seconds(windowing.hop_s)
    margin = clock.seconds(windowing.size_s - windowing.hop_s)
    pane_end = clock.floor_time("ingest_time", windowing.hop_s) + hop
    nearby_pane_ends = explode(
        sequence(pane_end - margin, pane_end + margin, hop)
    ).alias("pane_end")
    required_panes = materialize(
        late_samples.select(*SERIES, nearby_pane_ends).distinct()
    )
    nearby_samples = messages.decode_panes(
        records, required_panes, windowing.hop_s
    ).join(missed_records, list(RECORD_KEY), "left")
    # Samples that missed no window use their own ingest time as the watermark, which leaves all their windows open.
    watermarked_samples = nearby_samples.withColumn(
        "mark", coalesce("mark", "ingest_time")
    )
    sample_panes = panes.aggregate_by_ingest_time(
        watermarked_samples, windowing.hop_s, (*panes.LOGGED_FIELDS, "mark")
    )
    affected_windows = windows.assemble_windows(sample_panes, SERIES, windowing).filter(
        "array_max(samples.mark) >= window_end"
    )
    live_sql = "filter(samples.voltage, (voltage, i) -> samples.mark[i] < window_end)"
    window_voltages = flatten_struct_once(
        affected_windows,
        expr(f"struct(samples.voltage AS full, {live_sql} AS live)"),
        [*SERIES, "window_end"],
    )
    scored = window_voltages.select(
        *SERIES,
        "window_end",
        size("full").alias("full_datapoints"),
        size("live").alias("live_datapoints"),
        windows.indicator("full", windowing).alias("full_indicator"),
        windows.indicator("live", windowing).alias("live_indicator"),
    )
    is_full_alert, is_live_alert = (
        (col(f"{prefix}_indicator") > threshold).eqNullSafe(True)
        for prefix in ("full", "live")
    )
    return scored.withColumn("alert_lost", is_full_alert & ~is_live_alert)
