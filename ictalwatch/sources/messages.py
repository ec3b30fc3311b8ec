"""Readers for the sample message log: a Kafka topic, or Parquet files with the same records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ictalwatch import schemas
from ictalwatch.functions import clock
from ictalwatch.settings import MAX_BATCH_RECORDS, SIGNAL_TOPIC
from ictalwatch.sources.tables import read_table, stream_table


class Topic(NamedTuple):
    """A Kafka topic, addressed as ``kafka://host:port,host:port/name``."""

    servers: str
    name: str

    @classmethod
    def parse(cls, location: str) -> Topic | None:
        """Parse a ``kafka://`` URI, or return None if the location is a path."""
        if not location.startswith("kafka://"):
            return None
        servers, _, name = location.removeprefix("kafka://").partition("/")
        return cls(servers, name or SIGNAL_TOPIC)

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options for subscribing to the topic."""
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}

    def stream_options(self, **overrides: object) -> dict[str, object]:
        """Return streaming options. By default, a new stream starts at the earliest offset and bounds its batch size."""
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MAX_BATCH_RECORDS,
        }
        return self.read_options | defaults | overrides

    @property
    def write_options(self) -> dict[str, str]:
        """Kafka sink options. The idempotent producer preserves per-key ordering across retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.enable.idempotence": "true",
        }


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the names and types in ``schemas.MESSAGES``."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("topic_partition"),
        "topic",
        clock.from_zoned("timestamp").alias("broker_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read the entire message log as a batch."""
    if topic := Topic.parse(source):
        return from_kafka(
            spark.read.format("kafka").options(**topic.read_options).load()
        )
    return read_table(spark, source, schemas.MESSAGES)


def stream_messages(spark: SparkSession, source: str, **options: object) -> DataFrame:
    """Stream the message log with source ``options`` such as ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``."""
    if topic := Topic.parse(source):
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**topic.stream_options(**options))
            .load()
        )
    return stream_table(spark, source, schemas.MESSAGES, **options)
