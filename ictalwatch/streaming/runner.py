"""Utilities for starting, resuming and awaiting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ictalwatch.sinks.store import DatabaseStore
from ictalwatch.sinks.tables import Table

LIVE_TRIGGER = "5 seconds"

# A foreachBatch callback, which receives a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and source configuration for a streaming job.

    A ``live`` job triggers every ``interval`` until it is stopped. Otherwise it processes the available data and
    terminates. ``source_options`` are passed to the stream reader, for example to limit the batch size.
    """

    checkpoint: str
    live: bool = False
    source_options: Mapping[str, object] = field(default_factory=dict)
    interval: str = LIVE_TRIGGER

    def start(
        self, name: str, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start one of the job's queries, passing each micro-batch and its batch ID to ``handler``."""
        trigger = (
            {"processingTime": self.interval} if self.live else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.checkpoint}/{name}")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class IdempotentAppender:
    """Appends micro-batches to a table idempotently, so a retried batch adds no duplicates.

    Spark only retries the batch that was in progress when a job stopped. A batch is therefore deduplicated against the
    table only if it doesn't directly follow one written by this instance; all others are appended without a read.
    """

    def __init__(self, table: Table | DatabaseStore) -> None:
        self._table = table
        self._next_batch_id: int | None = None

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id == self._next_batch_id:
            self._next_batch_id = None
            self._table.append(rows)
        else:
            self._table.append_missing(rows)
        self._next_batch_id = batch_id + 1
