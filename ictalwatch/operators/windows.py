"""Build and score sliding windows over sample series.

Samples are first aggregated into panes, one hop long. Each window is then assembled from its few panes, so the
fourfold overlap multiplies pane rows rather than sample rows. A window has the same ``samples`` column as a pane.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.functions.arrays import is_valid_signal
from ictalwatch.functions.indicator import compute_abnormality
from ictalwatch.operators import panes
from ictalwatch.operators.sequences import with_lookback_blocks
from ictalwatch.schemas import SERIES
from ictalwatch.settings import WINDOWING, Windowing

_BLOCK_HOPS = 64


def group_by_window(
    pane_rows: DataFrame,
    keys: Sequence[str],
    windowing: Windowing = WINDOWING,
    block_hops: int = _BLOCK_HOPS,
) -> GroupedData:
    """Group panes by key, ``block`` and the ``window_end`` of each window they belong to.

    Panes are shuffled once, into blocks of consecutive windows, and only then exploded per window. A block is
    ``block_hops`` hops longer than a window; shorter blocks reduce skew but duplicate more panes in the shuffle.
    """
    block_s = block_hops * windowing.hop_s + windowing.size_s
    lookback_s = windowing.size_s - windowing.hop_s
    blocks = with_lookback_blocks(
        pane_rows, "pane_end", lookback_s, block_s
    ).repartition(*keys, "block")
    window_ends = [
        col("pane_end") + clock.seconds(offset_s)
        for offset_s in range(0, windowing.size_s, windowing.hop_s)
    ]
    return (
        blocks.withColumn("window_end", explode(array(window_ends)))
        .filter(clock.time_block("window_end", block_s) == col("block"))
        .groupBy(*keys, "block", "window_end")
    )


def assemble_windows(
    pane_rows: DataFrame,
    keys: Sequence[str],
    windowing: Windowing = WINDOWING,
    block_hops: int = _BLOCK_HOPS,
) -> DataFrame:
    """Return one row per key and non-empty window, with its ``window_end`` and ordered ``samples``."""
    return panes.merge_panes(
        group_by_window(pane_rows, keys, windowing, block_hops)
    ).drop("block")


def build_sliding_windows(
    samples: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Group each series into sliding windows by ingest time.

    The broker's clock is used rather than the instrument's, so that a subject whose clock or connection lags is still
    scored instead of falling permanently behind the watermark.
    """
    return assemble_windows(
        panes.aggregate_by_ingest_time(samples, windowing.hop_s), SERIES, windowing
    )


def extract_ordered_voltages(
    windows: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Return each window's bounds, sample count and time-ordered voltages."""
    return windows.select(
        *SERIES,
        (col("window_end") - clock.seconds(windowing.size_s)).alias("window_start"),
        "window_end",
        panes.last_instr_time().alias("instr_time"),
        panes.sample_count().alias("num_datapoints"),
        (panes.sample_count() >= windowing.min_samples).alias("is_complete"),
        col("samples.voltage").alias("voltages"),
    )


def surrogate_seed() -> Column:
    """Derive a deterministic seed from the series and ``window_end``, so batch, streaming, reruns and retries agree."""
    return concat_ws("|", *SERIES, clock.epoch_seconds("window_end"))


def indicator(voltages_col: str, windowing: Windowing = WINDOWING) -> Column:
    """Compute the 32-bit ``abnormality_indicator`` of a window's ordered voltages, or null for incomplete windows."""
    is_scorable = (size(voltages_col) >= windowing.min_samples) & is_valid_signal(
        voltages_col
    )
    score = compute_abnormality(
        when(is_scorable, col(voltages_col)), surrogate_seed()
    ).abnormality_indicator
    return score.cast("float").alias("abnormality_indicator")


def score_windows(windows: DataFrame, windowing: Windowing = WINDOWING) -> DataFrame:
    """Score windows and return analysis store rows, with the window end as ``ingest_time``. Supports streaming."""
    return extract_ordered_voltages(windows, windowing).select(
        "instr_time",
        col("window_end").alias("ingest_time"),
        *SERIES,
        indicator("voltages", windowing),
        "num_datapoints",
    )


def score_instrument_panes(
    pane_rows: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Compute each window's sample count and score from instrument-time panes."""
    pruned_panes = pane_rows.withColumn(
        "samples", struct("samples.time_us", "samples.voltage")
    )
    windows = extract_ordered_voltages(
        assemble_windows(pruned_panes, SERIES, windowing), windowing
    )
    return windows.select(
        *SERIES, "window_end", "num_datapoints", indicator("voltages", windowing)
    )


def score_on_instrument_time(
    samples: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Score deduplicated samples in instrument-time windows, so that stalls and retries don't affect the result."""
    return score_instrument_panes(
        panes.build_deduplicated_panes(samples, windowing.hop_s), windowing
    )


def compute_signal_quality(
    samples: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Compute per-window indicators of an unreliable score: a flat lead, samples at the extremes, duplicate samples.

    Voltages are summarised once per pane, and the summaries are merged into windows.
    """
    pane_stats = expr(
        """struct(count(*) AS n, min(voltage) AS low, max(voltage) AS high, avg(voltage) AS mean,
            var_pop(voltage) AS variance,
            count(*) - size(array_remove(collect_list(voltage), min(voltage))) AS n_low,
            count(*) - size(array_remove(collect_list(voltage), max(voltage))) AS n_high)"""
    )
    pane_summaries = samples.groupBy(
        *SERIES,
        clock.tumbling_window("ingest_time", windowing.hop_s).end.alias("pane_end"),
    ).agg(pane_stats.alias("pane"), collect_list("time_us").alias("times"))
    windows = group_by_window(pane_summaries, SERIES, windowing).agg(
        F.sum("pane.n").cast("int").alias("num_datapoints"),
        size(array_distinct(flatten(collect_list("times")))).alias("n_times"),
        F.min("pane.low").alias("min_voltage"),
        F.max("pane.high").alias("max_voltage"),
        expr("sum(pane.n * pane.mean) / sum(pane.n)").alias("mean"),
        collect_list("pane").alias("panes"),
    )
    is_flat = col("min_voltage") == col("max_voltage")
    n_at_extremes = expr(
        """aggregate(panes, 0L, (total, pane) ->
            total + IF(pane.low = min_voltage, pane.n_low, 0) + IF(pane.high = max_voltage, pane.n_high, 0))"""
    )
    sum_of_squares = expr(
        "aggregate(panes, 0D, (total, p) -> total + p.n * (p.variance + pow(p.mean - mean, 2)))"
    )
    variance = try_divide(
        when(is_flat, 0.0).otherwise(sum_of_squares), col("num_datapoints") - 1
    )
    return windows.select(
        *SERIES,
        "window_end",
        "num_datapoints",
        (col("num_datapoints") - col("n_times")).alias("n_repeats"),
        "min_voltage",
        "max_voltage",
        when(is_flat, col("num_datapoints"))
        .otherwise(n_at_extremes.cast("int"))
        .alias("n_at_extremes"),
        is_flat.alias("is_flat"),
        sqrt(variance).alias("stddev_voltage"),
    )
