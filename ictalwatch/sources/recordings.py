"""Readers that load recordings as rows of ``file_path``, ``modified_at`` and ``content``.

A source is either a folder of files or a Parquet table with these columns and a ``.parquet`` suffix. The table scales
better to millions of small files. Paths are relative to the folder: ``S/S_T.edf`` for subject S and tape T. All files
are read regardless of name, except hidden files starting with a dot or an underscore.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr, url_decode

from ictalwatch import schemas
from ictalwatch.folders import Folder
from ictalwatch.functions import clock
from ictalwatch.sources.tables import read_table, stream_table

_SCHEMAS = {"edf": schemas.EDF_FILES, "csv": schemas.CSV_FILES}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _is_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _as_recordings(files_df: DataFrame, source: str, file_format: str) -> DataFrame:
    root = f"{Folder(files_df.sparkSession, source)}/"
    return files_df.select(
        substr("path", lit(len(root) + 1)).alias("file_path"),
        clock.from_zoned("modificationTime").alias("modified_at"),
        col("content").cast("string" if file_format == "csv" else "binary"),
    )


def _scan_folder(spark: SparkSession, source: str, subject: str | None) -> DataFrame:
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True)
    )
    if subject is None:
        return reader.load(source)
    escaped_subject = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", subject)
    return reader.load(
        [f"{source}/{escaped_subject}"]
        if (Folder(spark, source) / subject).exists()
        else []
    )


def _find_empty_files(scan_df: DataFrame, source: str, file_format: str) -> DataFrame:
    """Find zero-byte files, which the scan skips, by anti-joining its input file list against its output."""
    spark = scan_df.sparkSession
    # Build the DataFrame from the file index inside the JVM to avoid passing each path through Python.
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    root = Folder(spark, source).uri_path.rstrip("/")
    relative_path = substr(
        regexp_replace("value", r"\A[^/]*(//[^/]*)?", ""), lit(len(root) + 2)
    )
    listing_df = DataFrame(listing_jdf, spark).select(
        url_decode(regexp_replace(relative_path, r"\+", "%2B")).alias("file_path")
    )
    recordings_df = _as_recordings(scan_df, source, file_format)
    empty_files_df = listing_df.join(
        recordings_df.select("file_path"), "file_path", "left_anti"
    )
    empty_content = lit("").cast(recordings_df.schema["content"].dataType)
    return empty_files_df.withColumn("content", empty_content).to(
        recordings_df.schema.toNullable()
    )


def read_recordings(
    spark: SparkSession, source: str, file_format: str, subject: str | None = None
) -> DataFrame:
    """Read an ``edf`` or ``csv`` source as one row per file, optionally limited to the folder for ``subject``."""
    if _is_table(source):
        files_df = read_table(spark, source, _SCHEMAS[file_format])
        return (
            files_df
            if subject is None
            else files_df.filter(col("file_path").startswith(f"{subject}/"))
        )
    scan_df = _scan_folder(spark, source, subject)
    return _as_recordings(scan_df, source, file_format).union(
        _find_empty_files(scan_df, source, file_format)
    )


def stream_recordings(
    spark: SparkSession, source: str, file_format: str, **options: object
) -> DataFrame:
    """Stream files as they are uploaded. An empty file triggers a batch but yields no row; see ``with_empty_files``."""
    if _is_table(source):
        return stream_table(spark, source, _SCHEMAS[file_format], **options)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, **options)
    )
    return _as_recordings(reader.load(source), source, file_format)


def with_empty_files(batch_df: DataFrame, source: str, file_format: str) -> DataFrame:
    """Add all of the folder's empty files, old and new, to a ``stream_recordings`` batch, since streams skip them."""
    if _is_table(source):
        return batch_df
    return batch_df.union(
        _find_empty_files(
            _scan_folder(batch_df.sparkSession, source, None), source, file_format
        )
    )
