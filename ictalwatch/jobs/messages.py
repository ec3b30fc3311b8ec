"""Batch jobs on the whole message log. A ``log`` is a Parquet path or ``kafka://servers/topic``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.functions import clock
from ictalwatch.operators import alerts, messages, panes, windows
from ictalwatch.schemas import SERIES
from ictalwatch.session import materialize
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing
from ictalwatch.sinks.quarantine import message_quarantine
from ictalwatch.sinks.store import open_store
from ictalwatch.sinks.tables import by_day, save
from ictalwatch.sources.messages import read_messages
from ictalwatch.streaming.signal import archive_table


def quarantine_invalid_records(
    spark: SparkSession, log: str, quarantine: str
) -> DataFrame:
    """Idempotently append undecodable records to the ``quarantine`` table and return that table."""
    table = message_quarantine(spark, quarantine)
    table.append_missing(messages.find_undecodable_records(read_messages(spark, log)))
    return table.read()


def score_log(
    spark: SparkSession, log: str, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Score every window in the log. Matches the streaming job, but also includes late samples and open windows."""
    samples_df = messages.decode(read_messages(spark, log))
    return windows.score_windows(
        windows.build_sliding_windows(samples_df, windowing), windowing
    )


def backfill(
    spark: SparkSession,
    log: str,
    store: str,
    quarantine: str,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Score the whole log into a dedicated store, overwriting any previous backfill, and return its contents."""
    quarantine_invalid_records(spark, log, quarantine)
    target_store = open_store(spark, store)
    target_store.replace(score_log(spark, log, windowing))
    return target_store.read()


def rescore_archive(
    spark: SparkSession, archive: str, target: str, windowing: Windowing = WINDOWING
) -> DataFrame:
    """Score the sample archive by instrument time, even after the broker's retention period has expired.

    The archive is deduplicated, so the scores match those of ``windows.score_on_instrument_time`` on the log.
    They are written to the ``target`` table and returned.
    """
    samples_df = (
        archive_table(spark, archive)
        .read()
        .withColumn("time_us", clock.epoch_micros("instr_time"))
    )
    panes_df = panes.aggregate_by_instrument_time(
        samples_df, SERIES, ("time_us", "voltage"), windowing.hop_s
    )
    return save(
        windows.score_instrument_panes(panes_df, windowing),
        target,
        by_day("window_end", "window_date"),
    )


def cut_evidence_clips(
    spark: SparkSession,
    log: str,
    target: str,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Score the log and write the raw signal for each run of consecutive alerts to ``target``."""
    scores_df = materialize(score_log(spark, log, windowing))
    return save(
        alerts.extract_evidence_clips(
            scores_df, read_messages(spark, log), threshold, windowing
        ),
        target,
    )
