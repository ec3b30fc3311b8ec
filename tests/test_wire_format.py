"""Test decoding and number formatting against Python's JSON parser and formatter. All payloads are synthetic."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql.functions import lit, timestamp_seconds

from ictalwatch import schemas
from ictalwatch.functions.edf import round_to_six_decimals
from ictalwatch.functions.text import format_six_decimals
from ictalwatch.operators import messages
from ictalwatch.sources.messages import Topic, from_kafka
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    epoch_seconds,
    create_df,
    collect_sorted_tuples,
)

KEY = b'{"subject": "s1", "ch": "CZ-PZ"}'
VALUE = b'{"timestamp": 1711670402.147542, "v": -8.058608}'


def parse_json_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            (payload or b"").decode(),
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_number(field) -> Decimal | None:
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(field), re.ASCII
    )
    return Decimal(field) if is_number else None


def reference_decode(key: bytes | None, value: bytes | None) -> tuple | str:
    """Return a record's subject, channel, timestamp in microseconds and voltage, or its rejection reason."""
    parsed_key = parse_json_object(key)
    parsed_value = parse_json_object(value)
    if parsed_key is None or not all(
        isinstance(parsed_key.get(field), str) for field in ("subject", "ch")
    ):
        return "bad_key"
    if parsed_value is None:
        return "bad_value"
    seconds = parse_number(parsed_value.get("timestamp"))
    voltage = parse_number(parsed_value.get("v"))
    if seconds is None or not 0 <= seconds < 2**32:
        return "bad_timestamp"
    if voltage is None or abs(float(voltage)) >= 2.0**128 - 2.0**103:
        return "bad_voltage"
    micros = int((seconds * 10**6).to_integral_value(ROUND_HALF_UP))
    return parsed_key["subject"], parsed_key["ch"], micros, float(np.float32(voltage))


def corrupt_payload(payload: bytes, rng: random.Random) -> bytes:
    fragments = [
        b"",
        b"\xff",
        b"\x00",
        b"\t",
        b"\n",
        "–".encode(),
        "\U0001d4b3".encode(),
    ]
    fragments += [bytes([byte]) for byte in b"\"\\'{}[],:.-+eE09 d"]
    for _ in range(rng.choice([1, 1, 2])):
        position = rng.randrange(len(payload) + 1)
        payload = (
            payload[:position]
            + rng.choice(fragments)
            + payload[position + rng.choice([0, 1]) :]
        )
    return payload


def test_decoding_and_quarantine_match_strict_json_parser(spark):
    rng = random.Random(3)
    payloads = [(corrupt_payload(KEY, rng), VALUE) for _ in range(3000)]
    payloads += [(KEY, corrupt_payload(VALUE, rng)) for _ in range(6000)]
    payloads += [
        (None, None),
        (KEY, None),
        (b'{"subject": "a", "ch": "b", "ch": "c"}', VALUE),
        (KEY, VALUE + VALUE),
    ]
    numeric_edge_cases = b'true null [1] {} "" "1d" 1e400 -0.0 3.4028235e38 3.4028236e38 4294967295.9999994 1E+3 NaN'.split()
    for literal in [*numeric_edge_cases, b'" 1"', b"0." + b"1" * 60]:
        payloads += [
            (KEY, b'{"timestamp": %b, "v": 1}' % literal),
            (KEY, b'{"timestamp": 1, "v": %b}' % literal),
        ]
    records_df = create_df(
        spark,
        [(offset, 0, "t", MIDNIGHT, *pair) for offset, pair in enumerate(payloads)],
        schemas.MESSAGES,
    )
    outcomes = list(enumerate(reference_decode(*pair) for pair in payloads))

    actual_reasons = dict(
        collect_sorted_tuples(
            messages.find_undecodable_records(records_df).select("msg_offset", "reason")
        )
    )
    expected_reasons = {
        offset: outcome for offset, outcome in outcomes if isinstance(outcome, str)
    }
    assert [
        (payloads[offset], actual_reasons.get(offset))
        for offset, _ in outcomes
        if actual_reasons.get(offset) != expected_reasons.get(offset)
    ] == []
    samples_df = messages.decode(records_df).select(
        "msg_offset", *schemas.SERIES, "time_us", "voltage"
    )
    assert_rows_equal(
        samples_df,
        [
            (offset, *outcome)
            for offset, outcome in outcomes
            if offset not in expected_reasons
        ],
    )


def test_six_decimal_formatting_rounds_half_to_even_and_preserves_sign(spark):
    rng = np.random.default_rng(4)
    near_ties = (rng.integers(-(10**9), 10**9, 2000) + 0.5) / 1e6
    mixed_magnitudes = rng.normal(size=2000) * 10.0 ** rng.integers(-9, 13, 2000)
    values = np.concatenate(
        [
            near_ties,
            mixed_magnitudes,
            np.arange(-300, 300) / 128,
            [0.0, -0.0, 5e-7, -5e-7, 1.5e-6],
        ]
    )
    expected = [f"{value:.6f}" for value in values]
    numbers_df = create_df(spark, list(enumerate(values)), "id BIGINT, x DOUBLE")
    assert collect_sorted_tuples(
        numbers_df.selectExpr("id", format_six_decimals("x"))
    ) == list(enumerate(expected))
    assert round_to_six_decimals(values).tolist() == [float(text) for text in expected]


def test_topic_parse_distinguishes_kafka_urls_from_paths():
    assert Topic.parse("/data/log") is None
    assert Topic.parse("kafka://one:9092") == ("one:9092", "eeg-signal")
    options = Topic.parse("kafka://one:9092,two:9092/ward").read_options
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "ward",
    }


def test_from_kafka_maps_records_to_message_schema(spark):
    kafka_schema = (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT"
    )
    records_df = create_df(spark, [(KEY, VALUE, "ward", 3, 17)], kafka_schema)
    timestamped_df = records_df.withColumn(
        "timestamp", timestamp_seconds(lit(epoch_seconds(MIDNIGHT)))
    )
    expected_df = create_df(
        spark, [(17, 3, "ward", MIDNIGHT, KEY, VALUE)], schemas.MESSAGES
    )
    assert_rows_equal(from_kafka(timestamped_df), expected_df.toArrow())
