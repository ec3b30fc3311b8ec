"""The wire format of the signal topic: one JSON key and one JSON value per sample.

    key    {"subject": "sub01", "ch": "CZ-PZ"}
    value  {"timestamp": 1711670402.147542, "v": -8.058608}

Nearly every record is *canonical*, meaning formatted exactly as above. Canonical keys and values take a fast path:
regex validation and positional extraction, at a fraction of the cost of a JSON parse. Others fall back to the parser.

All functions support batch and streaming DataFrames, and none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, expr, when

from ictalwatch.functions import clock
from ictalwatch.functions.text import (
    parse_float,
    parse_json_object,
    format_millionths,
    format_six_decimals,
)
from ictalwatch.operators.frames import frames_to_samples
from ictalwatch.operators.layout import flatten_struct_once
from ictalwatch.schemas import RECORD_KEY, SERIES

_MAX_TIMESTAMP_S = 2**32

_KEY_TEXT = "string(msg_key)"
_VALUE_TEXT = "string(msg_value)"

# Excludes quotes, backslashes, control characters and the replacement character produced by invalid UTF-8.
_CANONICAL_NAME_PATTERN = r"[#-\[\]-퟿ !]*+"
_KEY_PATTERN = rf'\A\{{"subject": "{_CANONICAL_NAME_PATTERN}", "ch": "{_CANONICAL_NAME_PATTERN}"\}}\z'
_VALUE_PATTERN = (
    r'\A\{"timestamp": [1-3]\d{9}+\.\d{6}+, "v": -?+(?:[1-9]\d{0,8}+|0)\.\d++\}\z'
)
_KEY_IS_CANONICAL = f"{_KEY_TEXT} RLIKE r'{_KEY_PATTERN}'"
_VALUE_IS_CANONICAL = f"{_VALUE_TEXT} RLIKE r'{_VALUE_PATTERN}'"

# 1-based start positions of the fields in a canonical record.
_SUBJECT_POS = len('{"subject": "') + 1
_KEY_SEPARATOR = '", "ch": "'
_SECONDS_POS = len('{"timestamp": ') + 1
_MICROS_POS = _SECONDS_POS + len("1711670402.")
_VOLTAGE_POS = _MICROS_POS + len('147542, "v": ')

_CANONICAL_SUBJECT = (
    f"substring({_KEY_TEXT}, {_SUBJECT_POS}, key_middle - {_SUBJECT_POS})"
)
_CANONICAL_CHANNEL = f"substring(string(substring(msg_key, 1, length(msg_key) - 2)), key_middle + {len(_KEY_SEPARATOR)})"
_CANONICAL_TIME = f"bigint(string(substring(msg_value, {_SECONDS_POS}, 10) || substring(msg_value, {_MICROS_POS}, 6)))"
_CANONICAL_VOLTAGE = f"float(string(substring(msg_value, {_VOLTAGE_POS}, length(msg_value) - {_VOLTAGE_POS})))"

# The parsed fields of a key or value, wrapped in a single-element array. Missing or invalid fields are null.
_PARSED_KEY = f"""transform(array({parse_json_object(_KEY_TEXT, "subject: VARIANT, ch: VARIANT")}), body -> struct(
    IF(schema_of_variant(body.subject) = 'STRING', string(body.subject), NULL) AS subject_id,
    IF(schema_of_variant(body.ch) = 'STRING', string(body.ch), NULL) AS channel))"""

_SECONDS = "string(body.timestamp)"
_PARSED_VALUE = f"""transform(array({parse_json_object(_VALUE_TEXT, "timestamp: VARIANT, v: VARIANT")}), body -> struct(
    body IS NOT NULL AS is_object,
    CASE WHEN {parse_float(_SECONDS)} BETWEEN 0 AND 1e-7 THEN 0
         WHEN {parse_float(_SECONDS)} > 0 AND try_cast({_SECONDS} AS DECIMAL(38, 27)) < {_MAX_TIMESTAMP_S}
         THEN bigint(CAST({_SECONDS} AS DECIMAL(16, 6)) * {clock.MICROS_PER_SECOND})
    END AS time_us,
    {parse_float("string(body.v)", "FLOAT")} AS voltage))"""

_REJECTION_REASON = """CASE
    WHEN key IS NOT NULL AND (key.subject_id IS NULL OR key.channel IS NULL) THEN 'bad_key'
    WHEN value IS NULL THEN NULL
    WHEN NOT value.is_object THEN 'bad_value'
    WHEN value.time_us IS NULL THEN 'bad_timestamp'
    WHEN value.voltage IS NULL THEN 'bad_voltage' END"""


def _parse(records: DataFrame) -> DataFrame:
    """Add the parsed ``key`` and ``value``, each null if canonical, and a rejection ``reason`` for invalid records.

    Both pass through a generator, which stops predicate pushdown from duplicating the parsing in downstream filters.
    """
    parsed = records.selectExpr(
        "*",
        f"IF({_KEY_IS_CANONICAL}, NULL, {_PARSED_KEY}) AS key",
        f"IF({_VALUE_IS_CANONICAL}, NULL, {_PARSED_VALUE}) AS value",
    )
    return (
        parsed.withColumn("key", explode_outer("key"))
        .withColumn("value", explode_outer("value"))
        .selectExpr("*", f"{_REJECTION_REASON} AS reason")
    )


def _with_sample_fields(parsed: DataFrame) -> DataFrame:
    """Add the sample columns, extracted by position from canonical payloads and from the parsed JSON otherwise."""
    return parsed.withColumn(
        "key_middle", expr(f"instr({_KEY_TEXT}, '{_KEY_SEPARATOR}')")
    ).withColumns(
        {
            "subject_id": expr(
                f"IF(key IS NULL, {_CANONICAL_SUBJECT}, key.subject_id)"
            ),
            "channel": expr(f"IF(key IS NULL, {_CANONICAL_CHANNEL}, key.channel)"),
            "time_us": expr(f"IF(value IS NULL, {_CANONICAL_TIME}, value.time_us)"),
            "voltage": expr(f"IF(value IS NULL, {_CANONICAL_VOLTAGE}, value.voltage)"),
        }
    )


def decode(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode valid records into typed sample columns, followed by ``passthrough_cols``.

    A valid key has the strings ``subject`` and ``ch``, which are used unchanged. A valid value has a ``timestamp``
    in epoch seconds within [0, 2^32) and a voltage ``v`` that is finite as a 32-bit float. Numbers may be
    quoted; field order and extra fields are ignored.

    The broker timestamp becomes ``ingest_time``. The instrument timestamp is returned both as ``instr_time`` and in
    epoch microseconds as ``time_us``, which is cheaper to compute with.
    """
    return _with_sample_fields(_parse(records).filter("reason IS NULL")).select(
        *RECORD_KEY,
        col("broker_time").alias("ingest_time"),
        *SERIES,
        clock.from_epoch_micros("time_us").alias("instr_time"),
        "voltage",
        "time_us",
        *passthrough_cols,
    )


def decode_panes(
    records: DataFrame, target_panes: DataFrame, length_s: int
) -> DataFrame:
    """Decode samples and join them to ``target_panes`` on series and ``pane_end``. Other time ranges aren't decoded."""
    windowed = records.withColumn(
        "pane_end", clock.tumbling_window("broker_time", length_s).end
    )
    candidates = windowed.join(
        target_panes.select("pane_end").distinct(), "pane_end", "left_semi"
    )
    return decode(candidates, "pane_end").join(target_panes, [*SERIES, "pane_end"])


def find_undecodable_records(records: DataFrame) -> DataFrame:
    """Return the records that ``decode`` rejects, with their original bytes and the first applicable ``reason``."""
    non_canonical = records.filter(
        f"({_KEY_IS_CANONICAL} AND {_VALUE_IS_CANONICAL}) IS NOT TRUE"
    )
    return (
        _parse(non_canonical)
        .filter("reason IS NOT NULL")
        .select(*records.columns, "reason")
    )


def encode(frames: DataFrame, montage: Sequence[str]) -> DataFrame:
    """Return one row per timestamped frame and ``channel``, with ``voltage`` and JSON ``msg_key`` and ``msg_value``.

    Timestamp and voltage are formatted to six decimals. The timestamp is formatted only once per frame.
    """
    formatted = flatten_struct_once(
        frames,
        expr(f"struct({format_millionths('time_us')} AS time_text)"),
        frames.columns,
    )
    message_cols = {
        "msg_key": expr(
            """concat('{"subject": "', subject_id, '", "ch": "', channel, '"}')"""
        ),
        "msg_value": expr(
            f"""concat('{{"timestamp": ', time_text, ', "v": ', {format_six_decimals("voltage")}, '}}')"""
        ),
    }
    return (
        frames_to_samples(formatted, montage)
        .withColumns(message_cols)
        .drop("time_text")
    )


def round_trip(encoded: DataFrame) -> DataFrame:
    """Decode the output of ``encode`` without publishing it and report round-trip errors per replay.

    ``n_refused`` counts messages that would be quarantined, such as those of a tape that starts before 1970.
    ``n_altered`` counts those that decode to a different subject, channel or timestamp. ``max_voltage_error`` is the
    largest error from rounding to six decimals and casting to a 32-bit float.
    """
    records = encoded.selectExpr(
        "replay_id",
        "struct(subject_id, channel, time_us, voltage) AS sent",
        "binary(msg_key) AS msg_key",
        "binary(msg_value) AS msg_value",
    )
    decoded = _with_sample_fields(_parse(records))
    is_valid = col("reason").isNull()
    is_altered = expr(
        "subject_id != sent.subject_id OR channel != sent.channel OR time_us != sent.time_us"
    )
    return decoded.groupBy("replay_id").agg(
        count("*").alias("n_messages"),
        count("reason").alias("n_refused"),
        count_if(is_valid & is_altered).alias("n_altered"),
        F.max(when(is_valid, expr("abs(voltage - sent.voltage)"))).alias(
            "max_voltage_error"
        ),
    )
