"""Map-side pre-aggregation of streaming samples into arrays, ahead of a stateful operator.

Streams have no stateless ``groupBy``. Pre-aggregating within each task reduces the row count by up to 1000x, without
a shuffle or state, before a windowed aggregation expands, shuffles and stores the rows.

A *run* holds delta-encoded samples from one topic partition: the first sample's time and offset in full, then 32-bit
deltas between consecutive samples. Deltas compress very well, and the saving applies to every overlapping window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from ictalwatch.session import overriding

_RUN_SCHEMA = """STRUCT<topic_partition: INT, time_us: BIGINT, msg_offset: BIGINT,
    time_us_steps: ARRAY<INT>, msg_offset_steps: ARRAY<INT>, voltage: ARRAY<FLOAT>>"""
_SAMPLES_SCHEMA = "STRUCT<time_us: ARRAY<BIGINT>, voltage: ARRAY<FLOAT>>"
_DELTA_ENCODED_FIELDS = ("time_us", "msg_offset")
# Null sentinel, chosen so that nulls sort first.
_INT64_MIN = np.iinfo(np.int64).min

# Build runs from this many samples at a time, so they stay long even when hundreds of series are interleaved.
_SAMPLES_PER_BATCH = 1 << 16
_WINDOWS_PER_BATCH = 32
_MAX_ARROW_BATCH_BYTES = 2 << 20


def collect_locally(
    stream_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect each of ``fields`` into an array per key and Arrow batch. A key may appear in multiple output rows."""
    keys, fields = list(keys), list(fields)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices, is_group_start = _argsort_by_key(batch, keys)
            group_starts = np.flatnonzero(is_group_start)
            list_arrays = [
                _to_list_array(group_starts, batch[name].take(sort_indices))
                for name in fields
            ]
            yield pa.record_batch(
                [
                    *batch.select(keys).take(sort_indices[group_starts]).columns,
                    *list_arrays,
                ],
                [*keys, *fields],
            )

    schema_df = stream_df.select(*keys, *(array(name).alias(name) for name in fields))
    return stream_df.select(*keys, *fields).mapInArrow(
        aggregate_batches, schema_df.schema.toNullable()
    )


def collect_runs(samples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each key's samples as one row per ``run``, with its latest ``ingest_time``. A key may have many runs."""
    keys = list(keys)

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            sort_indices, is_run_start = _argsort_by_key(
                batch, [*keys, "topic_partition"]
            )
            deltas_by_field = {
                name: np.diff(_to_int64_array(batch[name])[sort_indices], prepend=0)
                for name in _DELTA_ENCODED_FIELDS
            }
            for deltas in deltas_by_field.values():
                is_run_start |= deltas != deltas.astype(np.int32)
            run_starts = np.flatnonzero(is_run_start)
            first_samples = batch.take(sort_indices[run_starts])
            run_fields = {
                name: first_samples[name]
                for name in ("topic_partition", *_DELTA_ENCODED_FIELDS)
            }
            for name, deltas in deltas_by_field.items():
                run_fields[f"{name}_steps"] = _to_list_array(
                    run_starts, np.where(is_run_start, 0, deltas).astype(np.int32)
                )
            run_fields["voltage"] = _to_list_array(
                run_starts, batch["voltage"].take(sort_indices)
            )
            max_ingest_times = np.maximum.reduceat(
                batch["ingest_time"].to_numpy()[sort_indices], run_starts
            )
            output_batch = first_samples.select(keys).append_column(
                "ingest_time", pa.array(max_ingest_times)
            )
            yield output_batch.append_column(
                "run", pa.record_batch(run_fields).to_struct_array()
            )

    schema_df = samples_df.select(
        *keys, "ingest_time", lit(None).cast(_RUN_SCHEMA).alias("run")
    )
    projected_df = samples_df.select(
        *keys, "ingest_time", "topic_partition", *_DELTA_ENCODED_FIELDS, "voltage"
    )
    return projected_df.mapInArrow(encode_runs, schema_df.schema.toNullable())


def merge_runs(windows_df: DataFrame) -> DataFrame:
    """Replace each row's ``runs`` and ``n_samples`` with decoded ``samples``, sorted by time, partition and offset."""
    keys = windows_df.drop("runs", "n_samples").columns

    def decode_and_sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _WINDOWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _WINDOWS_PER_BATCH)
        )
        for chunk in chunks:
            runs, bounds = chunk["runs"].flatten(), np.append(
                0, chunk["n_samples"].to_numpy().cumsum()
            )
            voltages, (times, offsets) = runs.field("voltage"), (
                _decode_deltas(runs, name) for name in _DELTA_ENCODED_FIELDS
            )
            partitions = _to_int64_array(runs.field("topic_partition")).repeat(
                voltages.value_lengths().to_numpy()
            )
            sort_keys = np.stack([offsets, partitions, times])
            sort_indices = np.concatenate(
                [
                    start + np.lexsort(sort_keys[:, start:stop])
                    for start, stop in pairwise(bounds)
                ]
            )
            fields = {
                "time_us": times[sort_indices],
                "voltage": voltages.flatten().take(sort_indices),
            }
            samples = pa.record_batch(
                {
                    name: _to_list_array(bounds[:-1], values)
                    for name, values in fields.items()
                }
            )
            yield chunk.select(keys).append_column("samples", samples.to_struct_array())

    schema_df = windows_df.select(
        *keys, lit(None).cast(_SAMPLES_SCHEMA).alias("samples")
    )
    return windows_df.mapInArrow(decode_and_sort, schema_df.schema.toNullable())


def limit_arrow_batches_by_rows(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches by row count only. Use when starting a query that calls ``collect_locally``.

    Otherwise Spark recomputes the batch's size in bytes after every sample, which takes 20% of the stage's runtime.
    """
    return overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    )


def limit_arrow_batches_by_bytes(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches by bytes. Use when starting a query that calls ``merge_runs``, as each row is a whole window."""
    return overriding(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_MAX_ARROW_BATCH_BYTES)},
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _SAMPLES_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _argsort_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group rows by key, and a mask marking each group's first row in that order."""
    codes = np.stack(
        [batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys]
    )
    # Downcast the codes, since narrow integers sort in linear time.
    sort_indices = np.lexsort(codes.astype(np.min_scalar_type(codes.max(initial=0))))
    return sort_indices, np.diff(codes.take(sort_indices, axis=1), prepend=-1).any(
        axis=0
    )


def _to_list_array(
    start_offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(start_offsets, len(values)), pa.int32()), values
    )


def _to_int64_array(values: pa.Array) -> np.ndarray:
    return values.cast(pa.int64()).fill_null(_INT64_MIN).to_numpy()


def _decode_deltas(runs: pa.StructArray, field_name: str) -> np.ndarray:
    """Decode a delta-encoded field into absolute values for all samples, concatenated in run order."""
    deltas = runs.field(f"{field_name}_steps")
    lengths = deltas.value_lengths().to_numpy()
    prefix_sums = deltas.flatten().to_numpy().cumsum(dtype=np.int64)
    return prefix_sums + (
        _to_int64_array(runs.field(field_name))
        - prefix_sums[lengths.cumsum() - lengths]
    ).repeat(lengths)
