"""Normalise EDF recordings to the standard montage.

Recordings differ in their spacer signals and extra leads. An export request specifies a tape type, which determines
the signals to drop. Tape types are entered manually: the latest request takes precedence, and an unknown type drops
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    max_by,
    posexplode_outer,
    size,
    when,
)

from ictalwatch.functions.edf import decode_frame_matrix, round_to_six_decimals
from ictalwatch.operators import edf
from ictalwatch.operators.layout import broadcast_if_fits, flatten_struct_once
from ictalwatch.schemas import TAPE_KEY
from ictalwatch.session import materialize
from ictalwatch.settings import DROPPED_SIGNALS, MONTAGE_CHANNELS

_RETAINED_SIGNALS = "filter(signals, s -> NOT array_contains(dropped, s.signal_no))"

# Disambiguate duplicate labels: the second occurrence gets the suffix .1, the third .2, and so on.
_NAMED_SIGNALS = """transform(kept, (s, position) -> struct(
    s.signal_no, s.physical_min, s.physical_max, s.digital_min, s.digital_max,
    concat_ws('.', s.label, nullif(size(filter(slice(kept.label, 1, position), label -> label = s.label)), 0))
        AS column_name))"""

_STATUS = """CASE
    WHEN edf_status != 'ok' THEN 'unreadable'
    WHEN request_id IS NULL THEN 'not_requested'
    WHEN array_min(per_record) != array_max(per_record) THEN 'mixed_rates'
    WHEN NOT type_fits THEN 'too_few_signals'
    ELSE 'exported' END"""


def _get_dropped_signals(tape_type_col: str) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN array({', '.join(map(str, signal_nos))})"
        for name, signal_nos in DROPPED_SIGNALS.items()
    )
    return expr(f"CASE {tape_type_col} {cases} ELSE array() END")


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest export request for each tape."""
    return requests.groupBy(*TAPE_KEY).agg(
        F.max("request_id").alias("request_id"),
        max_by("tape_type", "request_id").alias("tape_type"),
    )


def plan_exports(inspected_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each inspected file's latest request, retained signals (``kept``) and export ``status``.

    The status is the first match among ``unreadable``, ``not_requested``, ``mixed_rates`` (a CSV file has one
    time axis), ``too_few_signals`` (the tape type drops a signal that doesn't exist) and ``exported``.
    """
    with_requests = inspected_files.join(
        broadcast_if_fits(get_latest_requests(requests)), list(TAPE_KEY), "left"
    )
    with_retained_signals = with_requests.withColumn(
        "dropped", _get_dropped_signals("tape_type")
    ).selectExpr(
        "*",
        f"{_RETAINED_SIGNALS} AS kept",
        "coalesce(array_max(dropped), 0) <= size(signals) AS type_fits",
    )
    plan = expr(f"struct({_NAMED_SIGNALS} AS kept, type_fits, {_STATUS} AS status)")
    return flatten_struct_once(with_retained_signals, plan, with_requests.columns)


def find_rejected_requests(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest requests that produced no export, with a ``reason`` based on ``status`` and ``edf_status``."""
    latest_requests = get_latest_requests(requests).withColumn(
        "file_path", format_string("%1$s/%1$s_%2$s.edf", *TAPE_KEY)
    )
    reasons = outcomes.selectExpr(
        "file_path", "IF(status = 'unreadable', edf_status, status) AS reason"
    )
    return (
        latest_requests.join(reasons, "file_path", "left")
        .selectExpr(
            "request_id",
            *TAPE_KEY,
            "tape_type",
            "coalesce(reason, 'no_file') AS reason",
        )
        .filter("reason != 'exported'")
    )


def compare_signals_to_montage(exports: DataFrame, montage: Sequence[str]) -> DataFrame:
    """List each requested tape's retained signals with their new numbers, and compare their names with the montage."""
    selected = exports.filter(
        "edf_status = 'ok' AND request_id IS NOT NULL AND type_fits"
    )
    return (
        selected.select(
            "file_path",
            "request_id",
            posexplode_outer("kept").alias("position", "signal"),
        )
        .withColumn("channel", get(lit(list(montage)), "position"))
        .selectExpr(
            "file_path",
            "signal.signal_no",
            "request_id",
            "position + 1 AS channel_no",
            "signal.column_name",
            "channel",
            "signal.column_name <=> channel AS label_matches",
        )
    )


def infer_tape_types(
    inspected_files: DataFrame, requests: DataFrame, montage: Sequence[str]
) -> DataFrame:
    """Infer each readable file's tape type from its signal count, and compare it with the requested type.

    ``n_matching`` indicates confidence in the inference: it counts the retained labels that match the montage,
    ignoring ASCII case.
    """
    cases = " ".join(
        f"WHEN {MONTAGE_CHANNELS + len(signal_nos)} THEN '{name}'"
        for name, signal_nos in DROPPED_SIGNALS.items()
    )
    upper_label_sql = (
        "translate(label, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )
    matches_sql = f"zip_with({_RETAINED_SIGNALS}.label, expected, (label, name) -> {upper_label_sql} = name)"
    files = (
        edf.filter_readable(inspected_files)
        .selectExpr("*", f"CASE size(signals) {cases} END AS inferred_type")
        .withColumns(
            {
                "dropped": _get_dropped_signals("inferred_type"),
                "expected": lit([n.removesuffix(".1") for n in montage]),
            }
        )
        .selectExpr(
            "file_path",
            *TAPE_KEY,
            "size(signals) AS n_signals",
            "inferred_type",
            f"IF(inferred_type IS NULL, NULL, size(array_remove({matches_sql}, false))) AS n_matching",
        )
    )
    return files.join(get_latest_requests(requests), list(TAPE_KEY), "left").selectExpr(
        "file_path",
        "n_signals",
        "inferred_type",
        "n_matching",
        "tape_type AS requested_type",
        "inferred_type = tape_type AS agrees",
    )


def require_full_montage(exports: DataFrame) -> DataFrame:
    """Set ``status`` to ``too_few_channels`` for exportable tapes that lack the full montage needed for replay."""
    has_too_few_channels = (col("status") == "exported") & (
        size("kept") < MONTAGE_CHANNELS
    )
    return exports.withColumn(
        "status",
        when(has_too_few_channels, "too_few_channels").otherwise(col("status")),
    )


def count_frames(exports: DataFrame) -> DataFrame:
    """Return the tape key, ``edf_status`` and exported ``n_frames`` of each file from ``require_full_montage``.

    Counts come from the header. A file is only decoded if its header values are extreme enough to risk overflow.
    """
    overflow_risk_sql = "record_seconds > 1e200 OR exists(kept, s -> abs(s.physical_max - s.physical_min) > 1e200)"
    flagged = exports.withColumn(
        "is_extreme", expr(f"status = 'exported' AND ({overflow_risk_sql})")
    )
    header_count_sql = "IF(status = 'exported' AND NOT is_extreme, n_records * per_record[0], 0) AS n_frames"
    counts = materialize(
        flagged.selectExpr(
            "file_path", *TAPE_KEY, "edf_status", "is_extreme", header_count_sql
        )
    )
    if not counts.filter("is_extreme").isEmpty():
        decoded_counts = (
            extract_export_frames(edf.cut(flagged.filter("is_extreme")), ["file_path"])
            .groupBy("file_path")
            .count()
        )
        counts = counts.join(decoded_counts, "file_path", "left").withColumn(
            "n_frames", coalesce("count", "n_frames")
        )
    return counts.drop("is_extreme", "count")


def extract_export_frames(
    tape_pieces: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Decode full-montage tapes into the frames that a CSV round trip would produce, without serialising to text.

    Returns one row per time step with ``passthrough_cols``, ``line_no``, ``time_s`` and the first 23 ``voltages``.
    """
    passthrough_cols = list(passthrough_cols)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (layout, piece) in enumerate(
                zip(batch["layout"], batch["piece"])
            ):
                frame_indexes, raw_frames = decode_frame_matrix(
                    layout.as_py(), piece.as_py()
                )
                is_finite = np.isfinite(raw_frames).all(axis=1)
                frames = round_to_six_decimals(raw_frames[is_finite])
                offsets = np.arange(len(frames) + 1, dtype=np.int32) * MONTAGE_CHANNELS
                yield (
                    batch.select(passthrough_cols)
                    .take(np.full(len(frames), row_index))
                    .append_column("line_no", pa.array(frame_indexes[is_finite] + 2))
                    .append_column("time_s", pa.array(frames[:, 0]))
                    .append_column(
                        "voltages",
                        pa.ListArray.from_arrays(offsets, frames[:, 1:].ravel()),
                    )
                )

    passthrough_schema = (
        tape_pieces.select(passthrough_cols).schema.toNullable().toDDL()
    )
    schema = (
        f"{passthrough_schema}, line_no BIGINT, time_s DOUBLE, voltages ARRAY<DOUBLE>"
    )
    montage_layout = edf.layout(f"slice(kept, 1, {MONTAGE_CHANNELS})").alias("layout")
    return tape_pieces.select(*passthrough_cols, montage_layout, "piece").mapInArrow(
        decode_batches, schema
    )
