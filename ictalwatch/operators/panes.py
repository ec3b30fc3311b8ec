"""Operations on panes. A pane stores a few seconds of one series' samples in a single row.

A pane's ``samples`` column is a struct of equal-length arrays, one per field, sorted lexicographically by field.
The first field is always ``time_us``, the instrument time in epoch microseconds. Panes are partially aggregated
before the shuffle, so a thousand samples are shuffled as one row of primitive arrays, and even an unbounded series
is distributed across the cluster without skew.

Samples mostly arrive in order, so only the arrays that need it are zipped into structs and sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    inline_outer,
    size,
    sort_array,
    struct,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.schemas import RECORD_KEY, SERIES
from ictalwatch.settings import WINDOWING

# Fields retained for each logged sample. The log position breaks ties between duplicate timestamps.
LOGGED_FIELDS = ("time_us", *RECORD_KEY, "voltage")


def aggregate_by_ingest_time(
    samples: DataFrame, length_s: int, fields: Sequence[str] = LOGGED_FIELDS
) -> DataFrame:
    """Build one pane per series and ``length_s`` seconds of ingest time ending at ``pane_end``, keeping duplicates."""
    grouped = samples.groupBy(
        *SERIES, clock.tumbling_window("ingest_time", length_s).end.alias("pane_end")
    )
    return sort_samples(grouped.agg(*_collect_lists(fields)), fields)


def aggregate_by_instrument_time(
    samples: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    length_s: int,
    keep_resent: bool = True,
) -> DataFrame:
    """Build one pane per key and ``length_s`` seconds of instrument time ending at ``pane_end``.

    ``fields`` must start with ``time_us``, and their values must not be null.
    """
    length_us = length_s * clock.MICROS_PER_SECOND
    end_us = expr(f"time_us - pmod(time_us, {length_us}) + {length_us} AS pane_end")
    collected = samples.groupBy(*keys, end_us).agg(*_collect_lists(fields))
    return sort_samples(
        collected.withColumn("pane_end", clock.from_epoch_micros("pane_end")),
        fields,
        keep_resent,
    )


def build_deduplicated_panes(
    samples: DataFrame, length_s: int = WINDOWING.hop_s
) -> DataFrame:
    """Build instrument-time panes, keeping only the first ingested sample for each timestamp.

    A stuck clock could make a single pane arbitrarily large, so samples are first deduplicated within each minute
    of ingest time, and the partial panes are then merged. The result is partitioned by subject and ``pane_end``,
    so a subject's channels can be combined without another shuffle.
    """
    fields = ("time_us", "ingest_time", *RECORD_KEY, "voltage")
    by_minute = samples.withColumn(
        "minute", clock.tumbling_window("ingest_time", clock.MINUTE_S).end
    )
    partial_panes = aggregate_by_instrument_time(
        by_minute, [*SERIES, "minute"], fields, length_s, keep_resent=False
    )
    return merge_panes(
        partial_panes.repartition("subject_id", "pane_end").groupBy(
            *SERIES, "pane_end"
        ),
        keep_resent=False,
    )


def sort_samples(
    df: DataFrame, fields: Sequence[str], keep_resent: bool = True
) -> DataFrame:
    """Combine the array columns ``fields`` into a sorted ``samples`` struct.

    If ``keep_resent`` is false, deduplicate by timestamp, keeping the first sample.
    """
    arrays = {name: col(name) for name in fields}
    return _with_samples(
        df, arrays, _is_strictly_increasing(col("time_us")), keep_resent
    ).drop(*fields)


def merge_panes(groups: GroupedData, keep_resent: bool = True) -> DataFrame:
    """Merge each group's panes into one. If their time ranges don't overlap, concatenate without re-sorting samples."""
    collected = groups.agg(sort_array(collect_list("samples")).alias("parts"))
    arrays = {
        name: flatten(f"parts.{name}")
        for name in collected.schema["parts"].dataType.elementType.names
    }
    time_bounds = expr(
        "transform(parts.time_us, t -> array_distinct(array(t[0], element_at(t, -1))))"
    )
    return _with_samples(
        collected, arrays, _is_strictly_increasing(flatten(time_bounds)), keep_resent
    ).drop("parts")


def explode_panes(panes: DataFrame, *fields: str) -> DataFrame:
    """Explode panes into one row per sample, with ``time_us`` and the given ``fields``."""
    zipped = arrays_zip(*(f"samples.{name}" for name in ("time_us", *fields)))
    return panes.select("*", inline_outer(zipped).alias("time_us", *fields)).drop(
        "samples"
    )


def sample_count() -> Column:
    """Return the number of samples in a pane."""
    return size("samples.time_us")


def last_instr_time() -> Column:
    """Return the latest instrument timestamp in a pane."""
    return clock.from_epoch_micros(element_at("samples.time_us", -1))


def _collect_lists(fields: Sequence[str]) -> list[Column]:
    return [collect_list(name).alias(name) for name in fields]


def _is_strictly_increasing(times: Column) -> Column:
    return array_distinct(sort_array(times)) == times


def _with_samples(
    df: DataFrame, arrays: Mapping[str, Column], is_sorted: Column, keep_resent: bool
) -> DataFrame:
    """Add a ``samples`` struct of the ``arrays``, sorting them together where ``is_sorted`` is false."""
    zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    sorted_df = df.withColumn("sorted", when(~is_sorted, sort_array(zipped)))
    if not keep_resent:
        dedup_expr = "filter(sorted, (sample, i) -> i = 0 OR sample.time_us != sorted[i - 1].time_us)"
        sorted_df = sorted_df.withColumn("sorted", expr(dedup_expr))
    samples = struct(
        *(
            coalesce(f"sorted.{name}", array).alias(name)
            for name, array in arrays.items()
        )
    )
    return sorted_df.withColumn("samples", samples).drop("sorted")
