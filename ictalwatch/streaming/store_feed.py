"""Stream newly appended rows from an analysis store backed by a folder or a database table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ictalwatch import schemas
from ictalwatch.folders import Folder
from ictalwatch.functions import clock
from ictalwatch.operators.layout import cached
from ictalwatch.sinks.store import DatabaseStore, open_store
from ictalwatch.sinks.tables import Table, by_hash
from ictalwatch.sources.tables import stream_table
from ictalwatch.streaming.runner import BatchHandler, Run


def stream_folder_store(spark: SparkSession, store: str, run: Run) -> DataFrame:
    """Read a folder store as a stream. The stream can be started before the first score is written."""
    if not (folder := Folder(spark, store)).exists():
        folder.create()
    return stream_table(spark, store, schemas.ANALYSIS, **run.source_options)


def follow_store(
    spark: SparkSession, store: str, name: str, handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Start a query that passes new rows to ``handler``. The last batch may be redelivered after a restart.

    A database store is polled on every trigger for windows that end after the last one processed. This tracks the
    live job's writes, but does not pick up older windows that are backfilled later.
    """
    analysis_store = open_store(spark, store)
    if not isinstance(analysis_store, DatabaseStore):
        return run.start(name, stream_folder_store(spark, store, run), handler)
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return run.start(
        name,
        rate_stream,
        _DatabasePoller(
            analysis_store, f"{run.checkpoint}/{name}_cursor", handler, run.live
        ),
    )


class _DatabasePoller:
    """Polls a database for new windows, passes them to a handler, and then commits its cursor.

    A batch of scores is inserted in several transactions. In ``live`` mode, windows are therefore read one trigger
    after they are first seen, when the rest of their batch has been committed.
    """

    def __init__(
        self, store: DatabaseStore, cursor_path: str, handler: BatchHandler, live: bool
    ) -> None:
        self._store = store
        self._handle = handler
        self._live = live
        self._cursor = Table(
            store.spark,
            cursor_path,
            "name STRING, until TIMESTAMP_NTZ",
            ["name"],
            by_hash("name", 1),
        )
        self._cursor.recover()
        self._handled: datetime | None = (
            self._cursor.read().agg(F.max("until")).first()[0]
        )
        self._seen = self._handled

    def __call__(self, _: DataFrame, batch_id: int) -> None:
        previous_latest, self._seen = self._seen, self._store.latest_window()
        upper_bound = previous_latest if self._live else self._seen
        if upper_bound is None or (
            self._handled is not None and upper_bound <= self._handled
        ):
            return
        with cached(self._store.windows(self._handled, upper_bound)) as batch:
            self._handle(batch, batch_id)
        cursor_columns = lit(self._store.table).alias("name"), clock.timestamp_literal(
            upper_bound
        ).alias("until")
        self._cursor.upsert(self._store.spark.range(1).select(*cursor_columns))
        self._handled = upper_bound
