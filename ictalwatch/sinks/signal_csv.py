"""Signal CSV sink. Executors write one file per tape, named after the tape."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, size, struct, when

from ictalwatch.folders import Folder
from ictalwatch.functions.edf import decode_frame_matrix
from ictalwatch.operators import edf

LEDGER_SCHEMA = "file_path STRING, status STRING, csv_path STRING, n_channels INT, n_lines BIGINT, n_bytes BIGINT"


def _encode_csv_chunks(tape: dict) -> Iterator[bytes]:
    column_names = [signal["column_name"] for signal in tape["layout"]["signals"]]
    yield ",".join(["# Time", *column_names]).encode() + b"\n"
    line_format = b",".join([b"%.6f"] * (len(column_names) + 1)) + b"\n"
    for piece in tape["pieces"]:
        _, frames = decode_frame_matrix(tape["layout"], piece)
        yield line_format * len(frames) % tuple(frames.ravel().tolist())


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _write_atomically(fs: FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    """Write to a hidden temporary file and rename it, so that readers and retried tasks never see a partial file."""
    parent_dir, filename = posixpath.split(path)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    stream = fs.open_output_stream(temp_path)
    try:
        with stream:
            n_bytes = sum(stream.write(chunk) for chunk in chunks)
        fs.move(temp_path, path)
    except BaseException:
        fs.delete_file(temp_path)
        raise
    return n_bytes


def write_tapes(tapes_df: DataFrame, target: str) -> DataFrame:
    """Write the exportable tapes from ``operators.tapes.plan_exports`` and return one ledger row per file.

    Files are written lazily, when an action runs on the result. Recomputing it writes the same bytes.
    """
    target_uri = str(Folder(tapes_df.sparkSession, target).create())
    is_exported = col("status") == "exported"
    exports_df = tapes_df.select(
        "file_path",
        "status",
        "edf_status",
        when(is_exported, regexp_replace("file_path", r"\.edf\z", ".csv")).alias(
            "csv_path"
        ),
        when(is_exported, size("kept")).alias("n_channels"),
        when(is_exported, expr("n_records * per_record[0] + 1")).alias("n_lines"),
        when(
            is_exported,
            struct(edf.layout("kept").alias("layout"), edf.pieces().alias("pieces")),
        ).alias("tape"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(target_uri)
        for batch in batches:
            file_sizes = [
                (
                    _write_atomically(
                        fs, f"{root}/{path}", _encode_csv_chunks(tape.as_py())
                    )
                    if tape.is_valid
                    else None
                )
                for path, tape in zip(batch["csv_path"].to_pylist(), batch["tape"])
            ]
            yield batch.drop_columns("tape").append_column(
                "n_bytes", pa.array(file_sizes, pa.int64())
            )

    return exports_df.mapInArrow(
        write_partition, exports_df.drop("tape").schema.add("n_bytes", "long")
    )
