"""Deduplicated views of the analysis store.

The store has no unique key: batches can be appended twice and windows can be rewritten. A *window* is identified by
a series and a non-null ``ingest_time``, and its *score* is its maximum indicator. A *moment* is a subject and
``ingest_time`` pair with a score on any channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from ictalwatch.schemas import ANALYSIS_COLUMNS, WINDOW_KEY


def get_window_scores(analysis: DataFrame) -> DataFrame:
    """Return one row per window with its ``score``, which is null if the window was never scored."""
    window_rows = analysis.filter("ingest_time IS NOT NULL")
    return window_rows.groupBy(*WINDOW_KEY).agg(
        F.max("abnormality_indicator").alias("score")
    )


def get_scored_windows(analysis: DataFrame) -> DataFrame:
    """Return one row per window that has a non-null ``score``."""
    return get_window_scores(analysis.filter("abnormality_indicator IS NOT NULL"))


def get_max_scores_across_channels(analysis: DataFrame) -> DataFrame:
    """Return the maximum ``score`` across channels for each subject and scored ``ingest_time``."""
    scored = analysis.filter(
        "ingest_time IS NOT NULL AND abnormality_indicator IS NOT NULL"
    )
    return scored.groupBy("subject_id", "ingest_time").agg(
        F.max("abnormality_indicator").alias("score")
    )


def deduplicate_windows(analysis: DataFrame) -> DataFrame:
    """Keep one row per window, preferring the most samples, then latest instrument time, then highest indicator."""
    best_version = F.max(
        struct("num_datapoints", "instr_time", "abnormality_indicator")
    ).alias("best")
    return (
        analysis.filter("ingest_time IS NOT NULL")
        .groupBy(*WINDOW_KEY)
        .agg(best_version, count("*").alias("n_versions"))
        .select(*WINDOW_KEY, "best.*", "n_versions")
        .select(*ANALYSIS_COLUMNS, "n_versions")
    )
