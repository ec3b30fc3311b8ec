"""Parse and audit signal CSV files: a header line, then one line per time step with its seconds and 23 voltages.

Columns are read by position and the header is never trusted, since older exports wrote labels for columns that
they had dropped. A line is a valid frame if its first 24 fields are finite decimal numbers.

Files are first chunked by ``split_into_pieces``, so that a long tape can be parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last

from ictalwatch.functions.text import DECIMAL_PATTERN, INFINITY
from ictalwatch.operators.layout import flatten_struct_once
from ictalwatch.schemas import FRAME_COLUMNS

_LINES_PER_PIECE = 2048
# About 30,000 years. Only a frame this far from its tape's start can overflow a timestamp.
EXTREME_OFFSET_S = 10**12

_N_COLUMNS = len(FRAME_COLUMNS)
_FIELD_PATTERN = rf"[ \t\r]*+{DECIMAL_PATTERN}[ \t\r]*+"
_PARSED_NUMBERS = rf"""CASE WHEN line RLIKE r'\A(?:{_FIELD_PATTERN},){{{_N_COLUMNS - 1}}}{_FIELD_PATTERN}(?:,|\z)'
    THEN CAST(slice(split(line, ',', {_N_COLUMNS + 1}), 1, {_N_COLUMNS}) AS ARRAY<DOUBLE>) END"""
_IS_FRAME = f"coalesce(array_min(numbers) > -{INFINITY} AND array_max(numbers) < {INFINITY}, false)"

# The line format written by the export. Its numbers are too short to overflow, so any match is a valid frame.
_CANONICAL_LINE_PATTERN = ",".join([r"-?+\d{1,99}+\.\d++"] * _N_COLUMNS)
_IS_CANONICAL = rf"line RLIKE r'\A{_CANONICAL_LINE_PATTERN}\z'"


def split_into_pieces(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into pieces of whole lines, numbered by ``piece_no``. Empty files keep one row."""
    pieces_sql = rf"regexp_extract_all(content, r'(?:[^\n]*+\n|[^\n]++){{1,{_LINES_PER_PIECE}}}+|\A\z', 0)"
    return files.selectExpr(
        *files.drop("content").columns,
        f"posexplode_outer({pieces_sql}) AS (piece_no, content)",
    )


def explode_lines(pieces: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``line``, including the header, with ``passthrough_cols`` and a 1-based ``line_no``."""
    return (
        _with_lines(pieces)
        .selectExpr(
            *passthrough_cols, "piece_no", "posexplode_outer(lines) AS (position, line)"
        )
        .filter("line IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            f"bigint(piece_no) * {_LINES_PER_PIECE} + position + 1 AS line_no",
            "line",
        )
    )


def parse_frames(pieces: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per frame with ``passthrough_cols``, ``line_no``, ``time_s`` and the ``voltages`` array."""
    return (
        _parse(_get_data_lines(pieces, passthrough_cols))
        .filter("is_frame")
        .selectExpr(
            *passthrough_cols,
            "line_no",
            "numbers[0] AS time_s",
            f"slice(numbers, 2, {_N_COLUMNS - 1}) AS voltages",
        )
    )


def parse_wide_frames(pieces: DataFrame) -> DataFrame:
    """Return one row per frame with one column per field, named as in ``schemas.FRAME_COLUMNS``."""
    field_exprs = (
        f"numbers[{position}] AS {name}" for position, name in enumerate(FRAME_COLUMNS)
    )
    return (
        _parse(_get_data_lines(pieces, ["file_path"]))
        .filter("is_frame")
        .selectExpr("file_path", "line_no", *field_exprs)
    )


def find_suspect_lines(pieces: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return the data lines that fail ``is_frame``, or whose absolute ``time_s`` is at least ``EXTREME_OFFSET_S``."""
    candidates = _get_data_lines(pieces, passthrough_cols).filter(
        f"NOT {_IS_CANONICAL} OR instr(line, '.') > {len(str(EXTREME_OFFSET_S))}"
    )
    parsed = _parse(candidates).selectExpr(
        *candidates.columns, "is_frame", "numbers[0] AS time_s"
    )
    return parsed.filter(f"NOT is_frame OR abs(time_s) >= {EXTREME_OFFSET_S}")


def find_malformed_lines(pieces: DataFrame) -> DataFrame:
    """Return the data lines that are not valid frames."""
    return (
        find_suspect_lines(pieces, ["file_path"])
        .filter("NOT is_frame")
        .select("file_path", "line_no", "line")
    )


def audit_files(pieces: DataFrame) -> DataFrame:
    """Count each file's malformed lines, frames with extra fields and non-increasing times, and check its header width.

    Each piece is summarised within its partition, so only the summaries are shuffled.
    """
    preceding_pieces = (
        Window.partitionBy("file_path")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    breaks_at_start = col("first.time_s") <= last("last.time_s", ignorenulls=True).over(
        preceding_pieces
    )
    return (
        _summarise_pieces(pieces)
        .withColumn("breaks_at_start", breaks_at_start)
        .groupBy("file_path")
        .agg(
            expr("min_by(first_width, piece_no) AS header_fields"),
            expr("sum(n_frames) AS n_frames"),
            expr("sum(n_bad_lines) AS n_bad_lines"),
            expr("sum(n_wide_frames) AS n_wide_frames"),
            expr("sum(n_time_breaks) + count_if(breaks_at_start) AS n_time_breaks"),
            expr("max(max_time_s) AS last_time_s"),
            expr(
                "min_by(first.width, piece_no) FILTER (WHERE first IS NOT NULL) AS frame_fields"
            ),
        )
        .withColumn("header_matches", col("header_fields") == col("frame_fields"))
        .drop("frame_fields")
    )


def _summarise_pieces(pieces: DataFrame) -> DataFrame:
    """Compute each piece's ``audit_files`` counts, and the time and width of its ``first`` and ``last`` frame."""
    time_sql = f"""IF({_IS_CANONICAL}, double(substring_index(line, ',', 1)),
        transform(array({_PARSED_NUMBERS}), numbers -> IF({_IS_FRAME}, numbers[0], NULL))[0])"""
    line_stats_sql = f"transform(body, line -> struct({time_sql} AS time_s, {_field_count_sql('line')} AS width))"
    return (
        _with_lines(pieces)
        .selectExpr(
            "*", "IF(piece_no = 0, slice(lines, 2, size(lines)), lines) AS body"
        )
        .selectExpr(
            "*", f"filter({line_stats_sql}, line -> line.time_s IS NOT NULL) AS frames"
        )
        .selectExpr(
            "file_path",
            "piece_no",
            f"coalesce({_field_count_sql('get(lines, 0)')}, 0) AS first_width",
            "size(frames) AS n_frames",
            "size(body) - size(frames) AS n_bad_lines",
            f"size(filter(frames, frame -> frame.width > {_N_COLUMNS})) AS n_wide_frames",
            "size(filter(frames, (frame, i) -> frame.time_s <= get(frames, i - 1).time_s)) AS n_time_breaks",
            "array_max(frames.time_s) AS max_time_s",
            "get(frames, 0) AS first",
            "try_element_at(frames, -1) AS last",
        )
    )


def _field_count_sql(line_sql: str) -> str:
    return f"(octet_length({line_sql}) - octet_length(replace({line_sql}, ',')) + 1)"


def _with_lines(pieces: DataFrame) -> DataFrame:
    """Add the ``lines`` array. A trailing newline does not produce an extra empty line."""
    parts = pieces.selectExpr("*", r"split(content, '\n') AS parts")
    return parts.selectExpr(
        "*", "slice(parts, 1, size(parts) - int(element_at(parts, -1) = '')) AS lines"
    )


def _get_data_lines(pieces: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return explode_lines(pieces, passthrough_cols).filter("line_no > 1")


def _parse(data_lines: DataFrame) -> DataFrame:
    """Add each line's ``numbers`` and ``is_frame``."""
    fields = expr(f"struct(numbers, {_IS_FRAME} AS is_frame)")
    return flatten_struct_once(
        data_lines.selectExpr("*", f"{_PARSED_NUMBERS} AS numbers"),
        fields,
        data_lines.columns,
    )
