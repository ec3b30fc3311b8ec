"""Validation, header parsing and sample decoding for the European Data Format (Kemp et al. 1992).

A file has a 256-byte header, 256 more bytes per signal, and then records of little-endian 16-bit samples. Headers
are parsed with Spark expressions, so cataloguing and validation stay in the JVM. ``cut`` splits the records into
pieces so that a long recording can be decoded in parallel. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode_outer

from ictalwatch.functions.edf import physical_values
from ictalwatch.functions.text import parse_float, parse_bigint
from ictalwatch.operators.catalog import with_tape_key
from ictalwatch.operators.layout import flatten_struct_once

_HEADER_BYTES = 256
_CHUNK_BYTES = 128 * 1024

# Byte offset and width of each field we read. A signal field is stored for all signals before the next field begins,
# so its offset is multiplied by the number of signals.
_FILE_FIELDS = {
    "started": (168, 16),
    "n_records": (236, 8),
    "record_seconds": (244, 8),
    "n_signals": (252, 4),
}
_SIGNAL_FIELDS = {
    "label": (0, 16),
    "unit": (96, 8),
    "physical_min": (104, 8),
    "physical_max": (112, 8),
    "digital_min": (120, 8),
    "digital_max": (128, 8),
    "per_record": (216, 8),
}

_SIGNALS_SQL = f"""transform(arrays_zip({", ".join(_SIGNAL_FIELDS)}), (text, position) -> struct(
    position + 1 AS signal_no, trim(text.label) AS label, trim(text.unit) AS unit,
    {parse_float("trim(text.physical_min)")} AS physical_min,
    {parse_float("trim(text.physical_max)")} AS physical_max,
    {parse_bigint("trim(text.digital_min)")} AS digital_min,
    {parse_bigint("trim(text.digital_max)")} AS digital_max,
    {parse_bigint("trim(text.per_record)")} AS per_record))"""

_STATUS_SQL = f"""CASE
    WHEN subject_id IS NULL THEN 'bad_path'
    WHEN signals IS NULL THEN 'bad_header'
    WHEN exists(signals, s ->
        (s.physical_min != s.physical_max AND s.digital_min < s.digital_max AND s.per_record > 0) IS NOT TRUE)
        THEN 'bad_signal'
    WHEN n_bytes - {_HEADER_BYTES} * (size(signals) + 1)
        < 2 * n_records * aggregate(signals, 0D, (total, s) -> total + s.per_record) THEN 'truncated'
    ELSE 'ok' END"""

# The start time is formatted as dd.mm.yyhh.mm.ss, and years 85-99 map to the 20th century.
_RECORDED_AT_SQL = r"""CASE WHEN started RLIKE r'\A\d\d\.\d\d\.\d{4}\.\d\d\.[0-5]\d\z' THEN try_make_timestamp_ntz(
    1985 + (int(substring(started, 7, 2)) + 15) % 100, int(substring(started, 4, 2)), int(substring(started, 1, 2)),
    int(substring(started, 9, 2)), int(substring(started, 12, 2)), int(substring(started, 15, 2))) END"""


def _text(offset: int | str, width: int | str) -> str:
    return f"decode(substring(content, 1 + {offset}, {width}), 'ISO-8859-1')"


def _signal_field_sql(offset: int, width: int) -> str:
    """Build SQL that extracts one header field for all ``n_signals`` signals as an array of strings."""
    concatenated = _text(
        f"{_HEADER_BYTES} + {offset} * n_signals", f"{width} * n_signals"
    )
    return f"regexp_extract_all({concatenated}, '(?s).{{{width}}}', 0)"


def inspect_headers(files: DataFrame) -> DataFrame:
    """Parse each file's header and assign an ``edf_status``. Corrupt content never raises an error.

    The status is the first match among ``bad_path`` (not ``S/S_T.edf``), ``bad_header`` (unparseable or
    non-positive counts, or a truncated header), ``bad_signal`` (an empty range or no samples), ``truncated`` (fewer
    data bytes than the header declares) and ``ok``.
    """
    field_sql = {name: f"trim({_text(*spec)})" for name, spec in _FILE_FIELDS.items()}
    passthrough_cols = ["file_path", "subject_id", "tape", "content"]
    headers = with_tape_key(files, "edf").selectExpr(
        *passthrough_cols,
        "bigint(length(content)) AS n_bytes",
        f"{field_sql['started']} AS started",
        f"{parse_bigint(field_sql['n_records'])} AS n_records",
        f"{parse_float(field_sql['record_seconds'])} AS record_seconds",
        f"int({parse_bigint(field_sql['n_signals'])}) AS announced",
    )
    is_valid = f"""n_records > 0 AND record_seconds > 0 AND announced > 0
        AND n_bytes >= {_HEADER_BYTES} * (announced + 1)"""
    signal_exprs = [
        f"{_signal_field_sql(*spec)} AS {name}" for name, spec in _SIGNAL_FIELDS.items()
    ]
    parsed = (
        headers.selectExpr("*", f"IF({is_valid}, announced, NULL) AS n_signals")
        .selectExpr(*headers.columns, *signal_exprs)
        .selectExpr(*headers.columns, f"{_SIGNALS_SQL} AS signals")
    )
    struct_sql = f"""struct(
        n_bytes, n_records, record_seconds, signals, {_RECORDED_AT_SQL} AS recorded_at, {_STATUS_SQL} AS edf_status)"""
    return flatten_struct_once(parsed, expr(struct_sql), passthrough_cols).withColumn(
        "per_record", col("signals.per_record")
    )


def build_validation_report(inspected: DataFrame) -> DataFrame:
    """Return one row per file with its size and status."""
    return inspected.selectExpr(
        "file_path", "subject_id", "tape", "n_bytes", "edf_status AS status"
    )


def filter_readable(inspected: DataFrame) -> DataFrame:
    """Keep the inspected files whose status is ``ok``."""
    return inspected.filter("edf_status = 'ok'")


def build_signal_catalog(inspected: DataFrame) -> DataFrame:
    """Return one row per signal of each readable file, with its sample rate and sample count."""
    signals = filter_readable(inspected).select(
        "file_path", "n_records", "record_seconds", "recorded_at", inline("signals")
    )
    return signals.selectExpr(
        "file_path",
        "signal_no",
        "label",
        "unit",
        "per_record / record_seconds AS rate_hz",
        "per_record * n_records AS n_samples",
        "physical_min",
        "physical_max",
        "recorded_at",
    )


def layout(signals: str) -> Column:
    """Build the metadata struct for decoding ``signals``, an array of some or all of a readable file's signals."""
    return expr(f"struct(record_seconds, per_record, {signals} AS signals)")


def pieces() -> Column:
    """Split a readable file's declared records into an array of (``first_record``, ``data``) structs."""
    record_bytes = "2 * aggregate(per_record, 0L, (total, count) -> total + count)"
    records_per_piece = f"greatest({_CHUNK_BYTES} DIV file.record_bytes, 1)"
    start = f"{_HEADER_BYTES} * (size(per_record) + 1) + first_record * file.record_bytes + 1"
    length = f"least({records_per_piece}, n_records - first_record) * file.record_bytes"
    # Bind ``content`` to a lambda variable once, because each reference to the column would copy the whole file.
    return expr(
        f"""transform(array(struct(content, {record_bytes} AS record_bytes)), file ->
            transform(sequence(0L, n_records - 1, {records_per_piece}), first_record ->
                struct(first_record AS first_record, substring(file.content, {start}, {length}) AS data)))[0]"""
    )


def cut(files: DataFrame) -> DataFrame:
    """Explode the ``content`` of readable files into one row per ``piece``, indexed by ``piece_no``."""
    return files.select(
        *files.drop("content").columns,
        posexplode_outer(pieces()).alias("piece_no", "piece"),
    )


def _decode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (value.as_py() for value in batch.to_struct_array()):
            samples_per_record, record_seconds = (
                row["layout"]["per_record"],
                row["layout"]["record_seconds"],
            )
            yield pa.record_batch(
                {
                    "file_path": [row["file_path"]] * len(samples_per_record),
                    "signal_no": pa.array(
                        range(1, len(samples_per_record) + 1), pa.int32()
                    ),
                    "first_index": [
                        row["piece"]["first_record"] * count
                        for count in samples_per_record
                    ],
                    "rate_hz": [count / record_seconds for count in samples_per_record],
                    "physical_values": physical_values(row["layout"], row["piece"]),
                }
            )


def samples(file_pieces: DataFrame) -> DataFrame:
    """Decode pieces into one row per sample of each signal, in physical units, on the signal's own time axis."""
    schema = "file_path STRING, signal_no INT, first_index BIGINT, rate_hz DOUBLE, physical_values ARRAY<DOUBLE>"
    return (
        file_pieces.select("file_path", layout("signals").alias("layout"), "piece")
        .mapInArrow(_decode_pieces, schema)
        .selectExpr("*", "posexplode(physical_values) AS (position, physical_value)")
        .selectExpr(
            "file_path",
            "signal_no",
            "first_index + position AS sample_index",
            "(first_index + position) / rate_hz AS time_s",
            "physical_value",
        )
    )
