"""Health metrics for the message log: throughput, ingest lag and missing samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lag,
    lead,
    percentile_approx,
    shiftright,
    sort_array,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.operators.sequences import with_lookback_blocks, with_running_sum
from ictalwatch.schemas import SERIES
from ictalwatch.settings import SAMPLE_RATE_HZ

# Lags are ranked in blocks of about a quarter of a second.
_LAG_BLOCK_BITS = 18


def compute_throughput(records: DataFrame) -> DataFrame:
    """Count records, bytes and distinct keys per partition and minute, with the partition's share of that minute."""
    n_bytes = expr("coalesce(length(msg_key), 0L) + coalesce(length(msg_value), 0L)")
    minute_start = clock.tumbling_window("broker_time", clock.MINUTE_S).start.alias(
        "minute_start"
    )
    per_key = records.groupBy("topic_partition", minute_start, "msg_key").agg(
        count("*").alias("n_records"), F.sum(n_bytes).alias("n_bytes")
    )
    per_partition = per_key.groupBy("topic_partition", "minute_start").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        count("msg_key").alias("n_keys"),
    )
    minute_total = F.sum("n_records").over(Window.partitionBy("minute_start"))
    return per_partition.withColumn("load_share", col("n_records") / minute_total)


def find_heavy_hitters(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the series that account for at least ``min_share`` of all samples.

    Counts are exact. Partial aggregation shuffles only one row per series and task, so a sketch would save nothing.
    """
    counts = samples.groupBy(*SERIES).agg(count("*").alias("est_samples"))
    return counts.filter(
        col("est_samples") >= min_share * counts.agg(F.sum("est_samples")).scalar()
    )


def _with_lag(samples: DataFrame) -> DataFrame:
    return samples.withColumn(
        "lag_us", clock.epoch_micros("ingest_time") - col("time_us")
    )


def compute_lag_percentiles(samples: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 lag per subject, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = percentile_approx("lag_us", [0.5, 0.95, 0.99], accuracy).alias("lags")
    return (
        _with_lag(samples)
        .groupBy("subject_id")
        .agg(count("*").alias("n_samples"), percentiles)
        .selectExpr(
            "subject_id",
            "n_samples",
            "lags[0] AS p50_us",
            "lags[1] AS p95_us",
            "lags[2] AS p99_us",
        )
    )


def build_lag_report(samples: DataFrame, bucket_s: int = 5) -> DataFrame:
    """Compute the exact lower median lag per subject and time bucket, and its change from the adjacent prior bucket.

    The median is derived from cumulative counts, so a burst after a long stall never ends up in a single task.
    """
    bucket_keys = ["subject_id", "bucket_start"]
    bucket_start = clock.tumbling_window("ingest_time", bucket_s).start.alias(
        "bucket_start"
    )
    counts = (
        _with_lag(samples)
        .groupBy("subject_id", bucket_start, "lag_us")
        .agg(count("*").alias("n"))
    )
    ranked = with_running_sum(
        counts, bucket_keys, "lag_us", shiftright("lag_us", _LAG_BLOCK_BITS), n=col("n")
    )
    bucket_stats = ranked.groupBy(*bucket_keys).agg(
        F.sum("n").alias("n_samples"),
        F.min("lag_us").alias("min_lag_us"),
        expr("min(lag_us) FILTER (WHERE 2 * (n_before + n) >= n_total)").alias(
            "median_lag_us"
        ),
        F.max("lag_us").alias("max_lag_us"),
    )
    window_spec = Window.partitionBy("subject_id", "block").orderBy(
        clock.epoch_seconds("bucket_start")
    )
    previous_median = F.max("median_lag_us").over(
        window_spec.rangeBetween(-bucket_s, -bucket_s)
    )
    return (
        with_lookback_blocks(bucket_stats, "bucket_start", bucket_s)
        .withColumn("slip_us", col("median_lag_us") - previous_median)
        .filter("NOT is_copy")
        .drop("block", "is_copy")
    )


def signal_gaps(samples: DataFrame, rate_hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Find gaps of more than 1.5 sample periods between consecutive instrument timestamps in each series.

    Timestamps are paired within each minute, leaving a null ``earlier`` in the first pair and a null ``later`` in the
    last. These boundary pairs are resolved within each hour, then the remaining two per hour are resolved across hours.
    """
    periods = (col("later") - col("earlier")) / (clock.MICROS_PER_SECOND / rate_hz)
    is_gap = periods > 1.5
    is_boundary = periods.isNull()
    minute = expr(f"time_us DIV {clock.MINUTE_S * clock.MICROS_PER_SECOND} AS minute")
    hour = expr(f"minute DIV {clock.HOUR_S // clock.MINUTE_S}")
    pairs = (
        samples.groupBy(*SERIES, minute)
        .agg(sort_array(collect_set("time_us")).alias("times"))
        .selectExpr(
            *SERIES,
            "minute",
            "inline_outer(arrays_zip(array(NULL) || times, times)) AS (earlier, later)",
        )
    )
    for block in (hour, when(~is_boundary, hour)):
        window_spec = Window.partitionBy(*SERIES, block).orderBy("minute", "earlier")
        earlier = coalesce("earlier", lag("earlier").over(window_spec))
        pairs = (
            pairs.filter(is_boundary | is_gap)
            .withColumns(
                {
                    "earlier": earlier,
                    "is_last": lead("minute").over(window_spec).isNull(),
                }
            )
            .filter("later IS NOT NULL OR is_last")
        )
    return pairs.filter(is_gap).select(
        *SERIES,
        clock.from_epoch_micros("earlier").alias("gap_start"),
        clock.from_epoch_micros("later").alias("gap_end"),
        (F.round(periods).cast("bigint") - 1).alias("missing_samples"),
    )
