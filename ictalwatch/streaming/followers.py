"""Streaming jobs that consume scores as they are appended to the analysis store.

``store`` is the store's folder path. The alerting and paging jobs also accept a JDBC URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from ictalwatch import schemas
from ictalwatch.functions import clock
from ictalwatch.operators import alerts, dashboards, paging, rules, scores
from ictalwatch.operators.layout import cached
from ictalwatch.schemas import SERIES, WINDOW_KEY
from ictalwatch.settings import ALERT_THRESHOLD
from ictalwatch.sinks.tables import (
    DEFAULT_BUCKETS,
    Partitioning,
    Table,
    by_day,
    by_hash,
    by_time_block,
)
from ictalwatch.streaming.runner import IdempotentAppender, Run
from ictalwatch.streaming.store_feed import follow_store, stream_folder_store


def rule_alert_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``start_rule_alerts``."""
    schema = (
        "rule_id BIGINT, subject_id STRING, channel STRING, ingest_time TIMESTAMP_NTZ, "
        "threshold DOUBLE, abnormality_indicator FLOAT"
    )
    return Table(
        spark,
        path,
        schema,
        ("rule_id", *WINDOW_KEY),
        by_day("ingest_time", "ingest_date"),
    )


def start_rule_alerts(
    spark: SparkSession, store: str, alert_rules: DataFrame, target: str, run: Run
) -> list[StreamingQuery]:
    """Append one alert per rule and triggering window to ``target``, even for duplicate or late-arriving windows."""
    table = rule_alert_table(spark, target)

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        table.append_missing(rules.evaluate_rules(batch_df, alert_rules))

    return [follow_store(spark, store, "rule_alerts", append_alerts, run)]


def page_outbox(spark: SparkSession, path: str) -> Table:
    """Return the outbox table that ``start_pages`` appends to."""
    schema = (
        "observer_id BIGINT, subject_id STRING, page_time TIMESTAMP_NTZ, n_rules INT, n_channels INT, "
        "peak_channel STRING, peak_indicator FLOAT"
    )
    return Table(
        spark,
        path,
        schema,
        (*paging.RECIPIENT_KEY, "page_time"),
        by_day("page_time", "page_date"),
    )


def start_pages(
    spark: SparkSession,
    store: str,
    alert_rules: DataFrame,
    shifts: DataFrame,
    outbox: str,
    run: Run,
    quiet_s: int = 60,
) -> list[StreamingQuery]:
    """Page on-duty observers when rules fire, at most once every ``quiet_s`` seconds per observer and subject.

    Pages are appended to the ``outbox`` table; this job does not deliver them. The outbox is also the job's only
    state, so a retried batch appends only the missing pages.
    """
    table = page_outbox(spark, outbox)

    def append_pages(batch_df: DataFrame, _: int) -> None:
        with cached(
            paging.summarise_firings(rules.evaluate_rules(batch_df, alert_rules))
        ) as firings_df:
            existing_pages_df = table.read_near(
                firings_df.withColumnRenamed("ingest_time", "page_time"),
                reach_s=quiet_s,
            )
            table.append(paging.pages(firings_df, shifts, existing_pages_df, quiet_s))

    return [follow_store(spark, store, "pages", append_pages, run)]


def latest_state_table(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the output table of ``start_latest_state``."""
    schema = "subject_id STRING, channel STRING, last_seen TIMESTAMP_NTZ, last_score_time TIMESTAMP_NTZ, last_score FLOAT"
    return Table(spark, path, schema, SERIES, by_hash("subject_id", buckets))


def start_latest_state(
    spark: SparkSession,
    store: str,
    target: str,
    run: Run,
    buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Upsert each series' last-seen time and latest score into ``target``. Older rows never overwrite newer state."""
    table = latest_state_table(spark, target, buckets)
    updates_df = dashboards.get_latest_state(stream_folder_store(spark, store, run))
    return [
        run.start(
            "latest_state",
            updates_df,
            lambda batch_df, _: table.upsert(batch_df),
            "update",
        )
    ]


def _by_hour_and_subject(time_col: str, buckets: int) -> list[Partitioning]:
    return [by_time_block(time_col, clock.HOUR_S), by_hash("subject_id", buckets)]


def rollup_table(spark: SparkSession, path: str, buckets: int = 1) -> Table:
    """Return the output table of ``start_hourly_rollup``."""
    schema = (
        "subject_id STRING, hour_start TIMESTAMP_NTZ, n_rows BIGINT, n_scored BIGINT, n_above BIGINT, "
        "mean_indicator DOUBLE, max_indicator FLOAT"
    )
    return Table(
        spark,
        path,
        schema,
        ("subject_id", "hour_start"),
        _by_hour_and_subject("hour_start", buckets),
    )


def start_hourly_rollup(
    spark: SparkSession,
    store: str,
    target: str,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
    buckets: int = 1,
) -> list[StreamingQuery]:
    """Maintain an hourly rollup per subject in ``target``, deduplicating identical rows.

    Duplicates can arrive arbitrarily late, so distinct rows are persisted in a table next to the checkpoint rather
    than in streaming state. Each batch recomputes the affected hours from that table, which also makes it idempotent.
    Both tables are partitioned by hour. More subject ``buckets`` help when a batch contains few of the subjects.
    """
    table = rollup_table(spark, target, buckets)
    partitioning = _by_hour_and_subject("instr_time", buckets)
    dedup_table = Table(
        spark,
        f"{run.checkpoint}/distinct_rows",
        schemas.ANALYSIS,
        partitioning=partitioning,
        sort=SERIES,
    )
    hour_start = clock.tumbling_window("instr_time", clock.HOUR_S).start

    def upsert_rollup(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            affected_keys_df = incoming_df.select(
                "subject_id", hour_start.alias("hour")
            ).distinct()
            existing_df = dedup_table.read_partitions_of(incoming_df).withColumn(
                "hour", hour_start
            )
            matched_df = existing_df.join(
                affected_keys_df, affected_keys_df.columns, "left_semi"
            ).drop("hour")
            table.upsert(
                dashboards.hourly_rollup(
                    matched_df.unionByName(incoming_df).distinct(), threshold
                )
            )
            dedup_table.append_missing(incoming_df)

    return [
        run.start(
            "hourly_rollup", stream_folder_store(spark, store, run), upsert_rollup
        )
    ]


def transition_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``start_transitions``."""
    schema = "subject_id STRING, channel STRING, ingest_time TIMESTAMP_NTZ, old_state STRING, new_state STRING, score FLOAT"
    return Table(spark, path, schema, WINDOW_KEY, by_day("ingest_time", "ingest_date"))


def _get_latest_series_state(
    batch_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Return each series' latest ``ingest_time`` and the ``state`` after its most recent transition."""
    latest_times_df = (
        batch_df.filter("ingest_time IS NOT NULL")
        .groupBy(*SERIES)
        .agg(F.max("ingest_time").alias("ingest_time"))
    )
    changed_at = when(col("new_state").isNotNull(), col("ingest_time"))
    return (
        transitions_df.unionByName(latest_times_df, allowMissingColumns=True)
        .groupBy(*SERIES)
        .agg(
            F.max("ingest_time").alias("ingest_time"),
            max_by("new_state", changed_at).alias("state"),
        )
    )


def out_of_order_table(spark: SparkSession, transitions_path: str) -> Table:
    """Return the table of late windows skipped by ``start_transitions``, stored in a hidden folder of its output."""
    schema = "subject_id STRING, channel STRING, ingest_time TIMESTAMP_NTZ, score FLOAT"
    partitioning = by_day("ingest_time", "ingest_date")
    return Table(
        spark,
        f"{transitions_path}/_out_of_order/windows",
        schema,
        partitioning=partitioning,
    )


def start_transitions(
    spark: SparkSession,
    store: str,
    target: str,
    run: Run,
    threshold: float = ALERT_THRESHOLD,
    buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Append each series' state transitions (between ``ok``, ``alerting`` and ``no_data``) to ``target``.

    Windows no newer than their series' state, such as backfilled ones, go to ``out_of_order_table``. Per-key
    streaming state would route a series' entire backlog through one task. Instead, each series' last window is stored
    in a table next to the checkpoint and prepended to the next batch, which is then processed in parallel blocks.
    """
    append_transitions = IdempotentAppender(transition_table(spark, target))
    late_table = out_of_order_table(spark, target)
    state_table = Table(
        spark,
        f"{run.checkpoint}/last_windows",
        "subject_id STRING, channel STRING, ingest_time TIMESTAMP_NTZ, state STRING, batch_id BIGINT",
        SERIES,
        by_hash("subject_id", buckets),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.recover()
        prior_state_df = state_table.read_partitions_of(batch_df).join(
            batch_df, list(SERIES), "left_semi"
        )
        high_watermarks_df = prior_state_df.select(
            *SERIES, col("ingest_time").alias("known_until"), "batch_id"
        )
        windows_df = scores.get_window_scores(batch_df).join(
            high_watermarks_df, list(SERIES), "left"
        )
        if not state_table.is_empty():
            # A series whose state has the current batch ID was already processed before a restart.
            is_processed = col("batch_id").eqNullSafe(batch_id)
            late_table.append_missing(
                windows_df.filter("ingest_time <= known_until").filter(~is_processed)
            )
        new_windows_df = windows_df.filter(
            "known_until IS NULL OR ingest_time > known_until"
        )
        states_df = new_windows_df.select(
            *WINDOW_KEY, "score", alerts.alert_state(threshold).alias("state")
        )
        with cached(
            alerts.find_state_transitions(
                states_df.unionByName(prior_state_df, allowMissingColumns=True)
            )
        ) as transitions_df:
            append_transitions(
                transitions_df.join(prior_state_df, list(WINDOW_KEY), "left_anti"),
                batch_id,
            )
            state_table.upsert(
                _get_latest_series_state(batch_df, transitions_df).withColumn(
                    "batch_id", lit(batch_id).cast("bigint")
                )
            )

    return [
        run.start("transitions", stream_folder_store(spark, store, run), process_batch)
    ]
