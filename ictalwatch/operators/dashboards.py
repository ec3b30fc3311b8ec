"""Dashboard queries over the analysis store: recent rows, rankings and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    dense_rank,
    desc,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ictalwatch.functions import clock
from ictalwatch.operators.scores import deduplicate_windows, get_scored_windows
from ictalwatch.operators.sequences import with_running_sum
from ictalwatch.schemas import ANALYSIS_COLUMNS, SERIES
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing

_INSTR_DATE = "CAST(instr_time AS DATE) AS instr_date"
_SKETCH_BITS = 14


def get_latest_rows(analysis: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest ``limit`` distinct rows per series, ranked by ``recency``."""
    ordering = [
        desc_nulls_last(c)
        for c in (
            "instr_time",
            "ingest_time",
            "num_datapoints",
            "abnormality_indicator",
        )
    ]
    # Spark pushes the rank limit below the shuffle, so each input partition only shuffles its own latest rows.
    split_window = Window.partitionBy(*SERIES, "split").orderBy(*ordering)
    candidates = (
        analysis.withColumn("split", spark_partition_id())
        .withColumn("recency", dense_rank().over(split_window))
        .filter(col("recency") <= limit)
        .select(*ANALYSIS_COLUMNS)
        .distinct()
    )
    recency = row_number().over(Window.partitionBy(*SERIES).orderBy(*ordering))
    return candidates.withColumn("recency", recency).filter(col("recency") <= limit)


def get_recent_rows(analysis: DataFrame, lookback_s: int = 120) -> DataFrame:
    """Return distinct rows in each subject's last ``lookback_s`` seconds; ``recency`` ranks times, latest first."""
    cutoff = col("newest") - clock.seconds(lookback_s)
    recent_blocks = (
        analysis.groupBy("subject_id")
        .agg(F.max("instr_time").alias("newest"))
        .withColumn(
            "block",
            explode(sequence(clock.time_block(cutoff), clock.time_block("newest"))),
        )
    )
    recent_rows = (
        analysis.withColumn("block", clock.time_block("instr_time"))
        .join(recent_blocks, ["subject_id", "block"])
        .filter(col("instr_time") > cutoff)
        .select(*ANALYSIS_COLUMNS)
        .distinct()
    )
    recency_window = Window.partitionBy("subject_id").orderBy(desc("instr_time"))
    return recent_rows.withColumn("recency", dense_rank().over(recency_window))


def get_channel_rows(analysis: DataFrame, channel: str) -> DataFrame:
    """Return all rows of one channel; ``recency`` is the dense rank of their timestamps, latest first.

    Only distinct timestamps are ranked, in one-minute blocks, so no single task has to sort the whole time range or
    a heavily skewed timestamp.
    """
    rows = analysis.filter(col("channel") == channel)
    times = (
        rows.select("channel", "instr_time")
        .distinct()
        .withColumn("age", -clock.epoch_micros("instr_time"))
    )
    minute_block = -clock.time_block("instr_time", clock.MINUTE_S)
    ranks = with_running_sum(times, ["channel"], "age", minute_block, times=lit(1))
    recency = ranks.selectExpr("instr_time", "int(times_before + 1) AS recency")
    return rows.join(recency, "instr_time").select(*ANALYSIS_COLUMNS, "recency")


def get_latest_state(analysis: DataFrame) -> DataFrame:
    """Return the last-seen time and latest score per series, regardless of row order. Also supports streaming."""
    score = expr(
        "struct(instr_time AS last_score_time, abnormality_indicator AS last_score)"
    )
    last_score = F.max(when(col("abnormality_indicator").isNotNull(), score))
    return (
        analysis.groupBy(*SERIES)
        .agg(F.max("instr_time").alias("last_seen"), last_score.alias("last"))
        .select(*SERIES, "last_seen", "last.*")
    )


def get_top_windows(analysis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` windows by score per subject, breaking ties by earliest window, then channel name."""
    rank = row_number().over(
        Window.partitionBy("subject_id").orderBy(
            desc("score"), "ingest_time", "channel"
        )
    )
    ranked = get_scored_windows(analysis).select(
        "subject_id", rank.alias("score_rank"), "channel", "ingest_time", "score"
    )
    return ranked.filter(col("score_rank") <= limit)


def minute_rollup(analysis: DataFrame) -> DataFrame:
    """Aggregate scores per series and minute of instrument time, for plotting."""
    minute_start = clock.tumbling_window("instr_time", clock.MINUTE_S).start.alias(
        "minute_start"
    )
    return (
        deduplicate_windows(analysis)
        .groupBy(*SERIES, minute_start)
        .agg(
            count("*").alias("n_windows"),
            count("abnormality_indicator").alias("n_scored"),
            F.min("abnormality_indicator").alias("min_indicator"),
            avg("abnormality_indicator").alias("mean_indicator"),
            F.max("abnormality_indicator").alias("max_indicator"),
        )
    )


def hourly_rollup(
    distinct_rows: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Aggregate scores per subject and hour of instrument time."""
    hour_start = clock.tumbling_window("instr_time", clock.HOUR_S).start.alias(
        "hour_start"
    )
    return distinct_rows.groupBy("subject_id", hour_start).agg(
        count("*").alias("n_rows"),
        count("abnormality_indicator").alias("n_scored"),
        count_if(col("abnormality_indicator") > threshold).alias("n_above"),
        avg("abnormality_indicator").alias("mean_indicator"),
        F.max("abnormality_indicator").alias("max_indicator"),
    )


def daily_completeness(
    analysis: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Count the windows per series and day that are too short to score, complete, overfull or of unknown size."""
    size = col("num_datapoints")
    return (
        deduplicate_windows(analysis)
        .groupBy(*SERIES, expr(_INSTR_DATE))
        .agg(
            count("*").alias("n_windows"),
            count_if(size < windowing.min_samples).alias("n_short"),
            count_if(
                size.between(windowing.min_samples, windowing.ideal_samples)
            ).alias("n_complete"),
            count_if(size > windowing.ideal_samples).alias("n_overfull"),
            count_if(size.isNull()).alias("n_unknown"),
            (count("abnormality_indicator") / count("*")).alias("scored_share"),
        )
    )


def daily_totals(analysis: DataFrame) -> DataFrame:
    """Compute exact totals per day and subject, including duplicates, for reconciling a store with its source."""
    return analysis.groupBy(expr(_INSTR_DATE), "subject_id").agg(
        count("*").alias("n_rows"),
        count("abnormality_indicator").alias("n_scored"),
        count_distinct("channel").alias("n_channels"),
        coalesce(F.sum("num_datapoints"), lit(0)).alias("total_datapoints"),
        F.min("instr_time").alias("first_time"),
        F.max("instr_time").alias("last_time"),
    )


def monitored_counts(analysis: DataFrame) -> DataFrame:
    """Estimate distinct subjects and series per day, and distinct subjects over the trailing seven days.

    Uses HyperLogLog sketches with about 1 percent error. The store is scanned once, and each daily sketch is then
    merged into the seven rolling windows that contain that day.
    """
    daily_sketches = analysis.groupBy(expr(_INSTR_DATE)).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("subject_id"), _SKETCH_BITS).alias("subjects"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*SERIES), _SKETCH_BITS)).alias(
            "n_series"
        ),
    )
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("instr_date", "days_later").alias("instr_date"))
        .agg(
            expr("max(n_rows) FILTER (WHERE days_later = 0) AS n_rows"),
            expr(
                "max(hll_sketch_estimate(subjects)) FILTER (WHERE days_later = 0) AS est_subjects"
            ),
            expr("max(n_series) FILTER (WHERE days_later = 0) AS est_series"),
            expr("hll_sketch_estimate(hll_union_agg(subjects)) AS est_subjects_7d"),
        )
        .filter("n_rows IS NOT NULL")
    )


def score_percentiles(analysis: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and tail scores per channel, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = percentile_approx("score", [0.5, 0.9, 0.99, 0.999], accuracy).alias(
        "p"
    )
    return (
        get_scored_windows(analysis)
        .groupBy("channel")
        .agg(count("*").alias("n_scored"), percentiles)
        .selectExpr(
            "channel",
            "n_scored",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "p[3] AS p999",
        )
    )
