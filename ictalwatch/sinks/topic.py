"""Sinks for replayed tapes: a Kafka topic, or a folder that emulates the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, window

from ictalwatch import schemas
from ictalwatch.settings import SIGNAL_TOPIC
from ictalwatch.sinks.tables import Table
from ictalwatch.sources.messages import Topic


class LogFolder:
    """Parquet message log with lineage columns, which the scoring jobs can read like a topic.

    Each replay is written atomically, by one task to one file. A small ledger inside the folder tracks the replays
    and stays consistent with the log by syncing from the records after its last offset. Each record uses its
    instrument time as the broker timestamp, simulating live delivery with no latency.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 32) -> None:
        self.table = Table(
            spark,
            path,
            f"{schemas.MESSAGES}, replay_id BIGINT, line_no BIGINT, channel STRING",
        )
        self.ledger = Table(
            spark, f"{path}/_ledger/replays", "replay_id BIGINT, last_offset BIGINT"
        )
        self.partitions = partitions

    def published_replays(self) -> DataFrame:
        """Return the ``replay_id`` of every replay in the folder."""
        self._update_ledger()
        return self.ledger.read().select("replay_id")

    def publish(self, messages_df: DataFrame, replays_df: DataFrame) -> None:
        """Append replay messages with increasing offsets. ``messages_df`` must already be in playback order."""
        self._update_ledger()
        broker_cols = {
            "msg_offset": monotonically_increasing_id() + self._next_offset(),
            "topic_partition": pmod(F.hash("msg_key"), lit(self.partitions)),
            "topic": lit(SIGNAL_TOPIC),
            "broker_time": window("instr_time", "1 millisecond").start,
            "msg_key": col("msg_key").cast("binary"),
            "msg_value": col("msg_value").cast("binary"),
        }
        self.table.append(messages_df.withColumns(broker_cols))

    def _next_offset(self) -> int:
        return (
            0
            if self.ledger.is_empty()
            else self.ledger.read().agg(F.max("last_offset") + 1).first()[0] or 0
        )

    def _update_ledger(self) -> None:
        if not self.table.is_empty():
            untracked_df = self.table.read().filter(
                col("msg_offset") >= self._next_offset()
            )
            self.ledger.append(
                untracked_df.groupBy("replay_id")
                .agg(F.max("msg_offset").alias("last_offset"))
                .coalesce(1)
            )


class KafkaTopic:
    """Kafka sink with a ledger table that tracks fully published replays.

    Spark's Kafka writer is not transactional, so delivery is at-least-once: replays from an interrupted ``publish``
    are sent again, and consumers see duplicate samples.
    """

    def __init__(self, spark: SparkSession, topic: Topic, ledger: str) -> None:
        self.topic = topic
        self.ledger = Table(spark, ledger, "replay_id BIGINT")

    def published_replays(self) -> DataFrame:
        """Return the ``replay_id`` of every replay in the ledger."""
        return self.ledger.read()

    def publish(self, messages_df: DataFrame, replays_df: DataFrame) -> None:
        """Publish messages. Kafka preserves order only per producer, so each key is written by a single task."""
        sorted_df = messages_df.repartition("msg_key").sortWithinPartitions(
            "file_path", "replay_id", "line_no"
        )
        self._send(
            sorted_df.selectExpr("binary(msg_key) AS key", "binary(msg_value) AS value")
        )
        self.ledger.append(replays_df)

    def _send(self, records_df: DataFrame) -> None:
        records_df.write.save(format="kafka", **self.topic.write_options)


def open_target(
    spark: SparkSession, location: str, ledger: str
) -> LogFolder | KafkaTopic:
    """Open the Kafka or folder sink at ``location``. ``ledger`` is used only for Kafka."""
    topic = Topic.parse(location)
    return KafkaTopic(spark, topic, ledger) if topic else LogFolder(spark, location)
