"""Operations on frames. A frame holds all of a subject's channels at one instant, as a voltage array in montage order.

Tapes are kept as frames for as long as possible, since that takes 23 times fewer rows than one row per sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    try_add,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.operators import panes, signal_csv, windows
from ictalwatch.operators.layout import broadcast_if_fits, flatten_struct_once
from ictalwatch.schemas import SERIES, TAPE_KEY
from ictalwatch.session import materialize, shuffle_partitions
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing

REPLAY_COLUMNS = ("replay_id", "subject_id", "started_at")

# The maximum timestamp (about 292,000 years after 1970), minus a day of headroom for the windows after a sample.
_LAST_TIME_US = 2**63 - 1 - 24 * clock.HOUR_S * clock.MICROS_PER_SECOND

# A window of frames contains 23 series to score, so it uses smaller blocks than a single series does.
_BLOCK_HOPS = 12


def _join_replay_chunks(tapes: DataFrame, replays: DataFrame) -> DataFrame:
    """Join each tape to its replay chunks (``lot``), so its content is shuffled once per chunk, not per replay."""
    replay_list = sort_array(collect_list(struct("replay_id", "started_at"))).alias(
        "replays"
    )
    return tapes.join(
        broadcast_if_fits(replays.groupBy(*TAPE_KEY, "lot").agg(replay_list)),
        list(TAPE_KEY),
    )


def _explode_replays(chunks: DataFrame) -> DataFrame:
    return chunks.select("*", inline_outer("replays")).drop("lot", "replays")


def distribute_pieces_by_replay(pieces: DataFrame, replays: DataFrame) -> DataFrame:
    """Return one row per tape piece and replay, repartitioned to avoid skew from long or frequently replayed tapes."""
    n_partitions = shuffle_partitions(pieces.sparkSession)
    chunks = _join_replay_chunks(
        pieces, replays.withColumn("lot", pmod(F.hash("replay_id"), lit(n_partitions)))
    )
    return _explode_replays(
        chunks.repartitionById(n_partitions, col("lot") + col("piece_no"))
    )


def sort_tapes_for_replay(tapes: DataFrame, replays: DataFrame) -> DataFrame:
    """Return one row per whole tape and replay, globally sorted by path and replay.

    ``replays`` must include the tape's ``file_path``. Each partition gets an evenly sized range of replays.
    """
    n_partitions = shuffle_partitions(tapes.sparkSession)
    # Range bounds are sampled, so materialize the assignment to keep it stable across task retries.
    ranges = replays.repartitionByRange(
        n_partitions, "file_path", "replay_id"
    ).withColumn("lot", spark_partition_id())
    chunks = _join_replay_chunks(tapes, materialize(ranges)).repartitionById(
        n_partitions, "lot"
    )
    return _explode_replays(chunks.sortWithinPartitions("file_path"))


def with_instrument_time(frames: DataFrame) -> DataFrame:
    """Add ``instr_time`` and ``time_us``: the replay's start plus the frame's offset, to the nearest microsecond.

    Both are null if the result is outside the timestamp range. ``find_unreplayable_lines`` reports those frames.
    """
    raw_time_us = try_add(
        clock.epoch_micros("started_at"), expr("try_cast(rint(time_s * 1e6) AS BIGINT)")
    )
    time_us = when(raw_time_us.between(-_LAST_TIME_US, _LAST_TIME_US), raw_time_us)
    times = struct(
        clock.from_epoch_micros(time_us).alias("instr_time"), time_us.alias("time_us")
    )
    return flatten_struct_once(frames, times, frames.columns)


def find_unreplayable_lines(pieces: DataFrame, replays: DataFrame) -> DataFrame:
    """Find signal CSV lines that aren't valid frames, or whose timestamp is out of range in any replay of the tape."""
    candidates = signal_csv.find_suspect_lines(pieces, ["file_path", *TAPE_KEY])
    timestamped = with_instrument_time(candidates.join(replays, list(TAPE_KEY), "left"))
    unreplayable = timestamped.filter(
        "NOT is_frame OR replay_id IS NOT NULL AND time_us IS NULL"
    )
    return unreplayable.select("file_path", "line_no", "line").distinct()


def frames_to_samples(frames: DataFrame, montage: Sequence[str]) -> DataFrame:
    """Explode each frame's ``voltages`` into one row per ``channel`` with its ``voltage``."""
    channel_voltages = arrays_zip(lit(list(montage)), "voltages")
    return frames.select(
        "*", inline(channel_voltages).alias("channel", "voltage")
    ).drop("voltages")


def from_samples(samples: DataFrame, montage: Sequence[str]) -> DataFrame:
    """Pivot samples into frames, with null for missing channels. Channels outside the montage are dropped.

    A subject's channels are co-located while still packed as panes, so individual samples are never shuffled.
    """
    positions = range(1, len(montage) + 1)
    channel_panes = panes.build_deduplicated_panes(
        samples.filter(col("channel").isin(*montage))
    ).withColumn("position", array_position(lit(list(montage)), col("channel")))
    voltages_sql = ", ".join(
        f"max(voltage) FILTER (WHERE position = {position})" for position in positions
    )
    return (
        panes.explode_panes(channel_panes, "voltage")
        .groupBy("subject_id", "pane_end", "time_us")
        .agg(
            count("*").cast("int").alias("n_channels"),
            expr(f"array({voltages_sql}) AS voltages"),
        )
        .select(
            "subject_id",
            clock.from_epoch_micros("time_us").alias("instr_time"),
            "n_channels",
            "voltages",
        )
    )


def score_replays(
    frames: DataFrame, montage: Sequence[str], windowing: Windowing = WINDOWING
) -> DataFrame:
    """Score each replay independently over instrument-time windows. Only complete windows are split into channels."""
    replay_key = ("replay_id", "subject_id")
    positions = range(len(montage))
    frame_sql = ", ".join(
        f"float(voltages[{position}]) AS v{position}" for position in positions
    )
    timestamped = (
        with_instrument_time(frames)
        .filter("time_us IS NOT NULL")
        .withColumn("frame", expr(f"struct({frame_sql})"))
    )
    frame_panes = panes.aggregate_by_instrument_time(
        timestamped, replay_key, ("time_us", "line_no", "frame"), windowing.hop_s
    )
    summary = struct(
        panes.last_instr_time().alias("instr_time"),
        panes.sample_count().alias("num_datapoints"),
        when(panes.sample_count() >= windowing.min_samples, col("samples.frame")).alias(
            "complete"
        ),
    )
    frame_windows = windows.assemble_windows(
        frame_panes, replay_key, windowing, _BLOCK_HOPS
    )
    voltages_by_channel = expr(
        f"array({', '.join(f'complete.v{position}' for position in positions)})"
    )
    series = flatten_struct_once(
        frame_windows, summary, [*replay_key, "window_end"]
    ).select(
        "*",
        inline_outer(arrays_zip(lit(list(montage)), voltages_by_channel)).alias(
            "channel", "voltages"
        ),
    )
    score = windows.indicator("voltages", windowing)
    return series.select(
        "replay_id", *SERIES, "window_end", "instr_time", score, "num_datapoints"
    )


def summarise_replay_alerts(
    scores: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count alerting windows and find the peak-score window (earliest on ties) per replay and channel."""
    score = col("abnormality_indicator")
    peak = F.min(when(score.isNotNull(), struct(-score, "window_end")))
    return scores.groupBy("replay_id", *SERIES).agg(
        count("*").alias("n_windows"),
        count(score).alias("n_scored"),
        count_if(score > threshold).alias("n_alerts"),
        F.max(score).alias("peak_indicator"),
        peak.window_end.alias("peak_window_end"),
    )
