"""Spark session configuration and shared storage for intermediate results. No setting here affects query results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

DEFAULTS = {
    # Sample messages compress about 20x, so even a few megabytes justify a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    # Rows are expensive for their size (scoring, or opening a file per day), so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Split join partitions skewed by a high-volume subject, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task buffers this many panes in memory (about 100 MB) before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Open windows keep every sample in state, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every state store on an executor holds an off-heap write buffer, even when idle.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # Merge samples into sessions before the shuffle, so a high-volume subject doesn't overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Settings that only take effect when a session is created.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ictalwatch", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | settings
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS``, plus the local defaults in local mode, without overriding existing settings."""
    for key, value in (
        DEFAULTS | (_local_defaults(spark) if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the context keeps them for its lifetime."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet under the shared checkpoint directory and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate sizes for join planning.
    """
    scratch_path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults. Spark's own suit a cluster: 200 state stores per stream, a listing task per directory."""
    cores = str(spark.sparkContext.defaultParallelism)
    # On a local disk, the default manager spawns several processes for every checkpoint file it renames.
    file_manager = (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.streaming.checkpointFileManagerClass": file_manager,
    }


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ictalwatch-"))
    return sc.getCheckpointDir()
