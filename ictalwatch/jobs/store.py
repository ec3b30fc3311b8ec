"""Jobs that create, compact and repair the analysis store."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ictalwatch import schemas
from ictalwatch.folders import Folder
from ictalwatch.functions import clock
from ictalwatch.operators import dashboards, scores
from ictalwatch.session import materialize
from ictalwatch.sinks.store import FolderStore, open_store
from ictalwatch.sinks.tables import save

_IS_STORABLE = (
    "instr_time IS NOT NULL AND subject_id IS NOT NULL AND channel IS NOT NULL"
)


def load_store(
    spark: SparkSession, history: DataFrame, store: str, refused: str
) -> DataFrame:
    """Load historical scores into the store, overwriting any existing data.

    Returns the store's totals per day and subject. Rows with a null instrument time, subject or channel are written
    to the ``refused`` table. Raises ``OSError`` if the row count read back differs from the count written.
    """
    target = open_store(spark, store)
    valid_rows = history.filter(_IS_STORABLE)
    if isinstance(target, FolderStore):
        _require_distinct_source(history, store)
    save(history.filter(f"NOT ({_IS_STORABLE})"), refused)
    target.replace(valid_rows)
    stored_rows = target.read()
    if (n_stored := stored_rows.count()) != (n_valid := valid_rows.count()):
        raise OSError(f"the store holds {n_stored} rows, but {n_valid} were written")
    return dashboards.daily_totals(stored_rows)


def compact_store(
    spark: SparkSession, analysis: DataFrame, target: str, set_aside: str
) -> DataFrame:
    """Write a deduplicated copy of the store, keeping the most complete row per window.

    Rows without a window are written to the ``set_aside`` table. The source is never modified, so an interrupted run
    loses no data. Returns the new store, whose extra ``n_versions`` column holds each window's original row count.
    """
    _require_distinct_source(analysis, target)
    save(analysis.filter("ingest_time IS NULL"), set_aside)
    target_store = FolderStore(spark, target)
    return save(
        scores.deduplicate_windows(analysis),
        target,
        target_store.partitioning,
        target_store.sort,
    )


def merge_into_store(
    spark: SparkSession, recomputed: DataFrame, store: str
) -> DataFrame:
    """Upsert recomputed windows into a store directory, updating stale rows and inserting missing ones.

    Returns the full store with a ``merge_action`` for each row. A recomputed row replaces all rows for its window,
    even across date partitions. Only affected partitions are rewritten. The merge is idempotent and safe to rerun
    after an interruption.
    """
    merge_keys = list(schemas.WINDOW_KEY)
    target = FolderStore(spark, store, key=schemas.WINDOW_KEY)
    target.recover()
    source_rows = materialize(recomputed)
    min_time, max_time = source_rows.agg(
        F.min("ingest_time"), F.max("ingest_time")
    ).first()
    in_time_range = (
        col("ingest_time").between(
            clock.timestamp_literal(min_time), clock.timestamp_literal(max_time)
        )
        if min_time
        else lit(False)
    )
    matched_rows = materialize(
        target.read().filter(in_time_range).join(source_rows, merge_keys, "left_semi")
    )
    target.upsert(source_rows, matched_rows)

    updated_keys = matched_rows.select(
        *merge_keys, lit("updated").alias("merge_action")
    ).distinct()
    actions = (
        source_rows.select(merge_keys)
        .join(updated_keys, merge_keys, "left")
        .fillna("inserted", "merge_action")
    )
    merged = (
        target.read().join(actions, merge_keys, "left").fillna("kept", "merge_action")
    )
    return merged.select(*schemas.ANALYSIS_COLUMNS, "merge_action")


def _require_distinct_source(df: DataFrame, target: str) -> None:
    target_prefix = f"{Folder(df.sparkSession, target).uri_path}/"
    if any(urlparse(file).path.startswith(target_prefix) for file in df.inputFiles()):
        raise ValueError(
            f"{target} can't be rewritten from its own files; write to a new folder"
        )
