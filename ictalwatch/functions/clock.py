"""Arithmetic on ``TIMESTAMP_NTZ`` values that represent UTC.

Spark's ``unix_micros``, ``timestampdiff`` and ``date_trunc`` interpret a ``TIMESTAMP_NTZ`` in the session time
zone, which shifts results and breaks around daylight-saving transitions. These functions use only interval
arithmetic, so their results don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)

MINUTE_S = 60
HOUR_S = 3600
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    if dt.tzinfo is not None:
        raise ValueError("pass a naive datetime that means UTC")
    return lit(dt.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def micros_to_interval(count: Column | str) -> Column:
    """Convert a column of microseconds to an interval."""
    return _to_column(count) * expr(_MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", _to_column(end) - _to_column(start), expr(_MICROSECOND))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), timestamp)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, truncated towards zero."""
    return (_to_column(timestamp) - expr(_EPOCH)).cast("bigint")


def from_epoch_micros(count: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ``. Inverse of ``epoch_micros``."""
    return expr(_EPOCH) + micros_to_interval(count)


def floor_time(timestamp: Column | str, step_s: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_s`` seconds since the epoch."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, lit(step_s * MICROS_PER_SECOND)))


def tumbling_window(time_col: str, length_s: int) -> Column:
    """Return the ``start`` and ``end`` of the epoch-aligned ``length_s``-second window containing ``time_col``.

    Cheaper per row than ``floor_time``, but drops rows with a null timestamp, and Spark allows only one per projection.
    """
    return window(time_col, f"{length_s} seconds")


def time_block(timestamp: Column | str, block_s: int = HOUR_S) -> Column:
    """Return a time bucket id that is non-decreasing in ``timestamp`` and changes every ``block_s`` seconds.

    Adding it to a grouping or join key spreads a skewed subject or series across many tasks.
    """
    return floor(epoch_seconds(timestamp) / block_s)


def to_zoned(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, the only type that supports watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_zoned(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return from_epoch_micros(unix_micros(timestamp))
