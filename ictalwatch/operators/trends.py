"""Detect outages and baseline deviations in each series' scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.operators.scores import get_scored_windows
from ictalwatch.operators.sequences import (
    sessionize,
    with_lookback_blocks,
    with_running_max,
)
from ictalwatch.schemas import SERIES, WINDOW_KEY
from ictalwatch.session import materialize
from ictalwatch.settings import WINDOWING, Windowing


def find_score_outages(
    analysis: DataFrame, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Return one row per gap of more than one hop between consecutive scores of a series.

    Scores are first grouped into uninterrupted sessions; an outage is the gap between two of them.
    ``others_scored`` distinguishes a lead outage from a subject-wide one. An outage is longer than any gap within a
    session, so another channel had a score during it if and only if one of the subject's sessions overlaps it.
    """
    windows = analysis.filter("ingest_time IS NOT NULL")
    block = clock.time_block("first_time")
    scored = windows.filter("abnormality_indicator IS NOT NULL")
    sessions = materialize(sessionize(scored, SERIES, "ingest_time", windowing.hop_s))

    # A window may be stored both with and without a score. The unscored row then sorts after its session's start and
    # is filtered out.
    unscored = windows.filter("abnormality_indicator IS NULL").selectExpr(
        *SERIES, "ingest_time AS first_time"
    )
    timeline = sessions.unionByName(
        unscored.distinct(), allowMissingColumns=True
    ).selectExpr("*", "struct(first_time, last_time IS NULL) AS place")
    outages = (
        with_running_max(timeline, SERIES, "place", block, own=col("last_time"))
        .filter("own_before < first_time")
        .groupBy(*SERIES, col("own_before").alias("last_scored"))
        .agg(
            expr("max(first_time) FILTER (WHERE last_time IS NOT NULL) AS first_time"),
            expr("count_if(last_time IS NULL) AS n_unscored"),
        )
    )

    session_starts = sessions.groupBy("subject_id", "first_time").agg(
        F.max("last_time").alias("last_time")
    )
    latest_session_ends = with_running_max(
        session_starts, ["subject_id"], "first_time", block, reached=col("last_time")
    )
    return outages.join(latest_session_ends, ["subject_id", "first_time"]).selectExpr(
        *SERIES,
        "last_scored",
        "first_time AS next_scored",
        "n_unscored",
        "reached_before > last_scored AS others_scored",
    )


def baseline_deviation(
    analysis: DataFrame,
    min_z: float = 4.0,
    history_s: int = 300,
    min_baseline: int = 10,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Return the windows that score more than ``min_z`` standard deviations above their series' recent mean.

    The baseline ends one window length earlier, so that it shares no samples with the window being evaluated.

    Spark recomputes a sliding frame for every row. To avoid this, candidates are prefiltered using running sums,
    whose cost is independent of the history length, and exact baselines are computed only for those candidates.
    """
    blocks = with_lookback_blocks(
        get_scored_windows(analysis), "ingest_time", history_s
    )
    approx_baselines = _with_approximate_baseline(blocks, history_s, windowing.size_s)
    may_exceed_threshold = col("score") - col("mean") + (1 + min_z) * col(
        "error"
    ) > min_z * col("stddev")
    is_candidate = (
        ~col("is_copy") & (col("n_baseline") >= min_baseline) & may_exceed_threshold
    )
    candidates = (
        approx_baselines.groupBy(*SERIES, "block")
        .agg(
            sort_array(collect_list(struct("ingest_time", "score"))).score.alias(
                "scores"
            ),
            collect_list(
                when(
                    is_candidate,
                    struct("ingest_time", "score", "n_older", "n_baseline"),
                )
            ).alias("few"),
        )
        .selectExpr(*SERIES, "block", "scores", "inline(few)")
    )
    return (
        candidates.withColumn(
            "earlier", expr("explode(slice(scores, n_older + 1, n_baseline))")
        )
        .groupBy(*WINDOW_KEY, "block", "score", "n_baseline")
        .agg(
            avg("earlier").alias("baseline_mean"),
            stddev_samp("earlier").alias("baseline_stddev"),
        )
        .withColumn(
            "z_score", expr("try_divide(score - baseline_mean, baseline_stddev)")
        )
        .filter(col("z_score") > min_z)
        .drop("block")
    )


def _with_approximate_baseline(blocks: DataFrame, from_s: int, to_s: int) -> DataFrame:
    """Add statistics of the scores ``from_s`` to ``to_s`` seconds before each window, by differencing running sums.

    ``n_baseline`` counts those scores and ``n_older`` counts the block's earlier ones. ``mean`` and ``stddev`` lose
    precision to floating-point cancellation, but the loss is well below ``error``.
    """
    block_window = Window.partitionBy(*SERIES, "block").orderBy("time_us")
    through_baseline = block_window.rangeBetween(
        Window.unboundedPreceding, -to_s * clock.MICROS_PER_SECOND
    )
    before_baseline = block_window.rangeBetween(
        Window.unboundedPreceding, -from_s * clock.MICROS_PER_SECOND - 1
    )
    aggregates = {
        "n": count("score"),
        "sum": F.sum("score"),
        "squares": expr("sum(double(score) * score)"),
    }
    return (
        blocks.withColumn("time_us", clock.epoch_micros("ingest_time"))
        .select(
            "*",
            *(
                agg.over(through_baseline).alias(f"{name}_all")
                for name, agg in aggregates.items()
            ),
            *(
                coalesce(agg.over(before_baseline), lit(0)).alias(f"{name}_older")
                for name, agg in aggregates.items()
            ),
        )
        .selectExpr(
            *blocks.columns,
            "int(n_older) AS n_older",
            "int(n_all - n_older) AS n_baseline",
            "try_divide(sum_all - sum_older, n_baseline) AS mean",
            "sqrt(try_divide(abs(squares_all - squares_older - n_baseline * mean * mean), n_baseline - 1)) AS stddev",
            "1e-5 * sqrt(squares_all) AS error",
        )
    )
