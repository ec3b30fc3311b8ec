"""Compute corpus-wide n-gram counts and return them to each block of documents.

The full n-gram table is as large as the corpus, so it can't be broadcast, and a join with one row per n-gram shuffles
many times the corpus size. Instead, each block pre-aggregates its n-grams and emits one compressed row of partial
counts per hash range. Each range sums its partial counts and returns only the totals, in the original key order.

If every block wrote to every range, these rows would shrink as the corpus grows, and the range holding the most
frequent n-gram would receive data from all blocks. So counts use tree aggregation with bounded fan-out: a *relay*
(intermediate node) merges several senders' counts for a wide range, forwards them to its subranges, and routes the
totals back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from ictalwatch.llm.batches import lengths_to_offsets
from ictalwatch.session import materialize

BLOCK_BYTES = 4 << 20
# With the default block size, 32 GiB of text needs no relays and 256 TiB needs one relay level.
MAX_FAN_OUT = 8192
_ROW_OVERHEAD_BYTES = 32
_PARTIAL_COUNTS_SCHEMA = (
    "sender BIGINT, key_range BIGINT, key_steps BINARY, counts BINARY"
)
_TOTALS_SCHEMA = "sender BIGINT, key_range BIGINT, totals BINARY"


@dataclass(frozen=True)
class Blocks:
    """Rows with a deterministic ``block`` number, so that task retries see the same assignment."""

    rows: DataFrame
    n_blocks: int
    n_bytes: int


def partition_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Measure ``docs`` and partition them into blocks of up to roughly ``block_bytes``. ``text`` must not be null.

    Rows are hash-partitioned. Duplicate rows share a hash, so if they would overflow a block, rows are partitioned
    by position instead and materialized to shared storage to keep the assignment stable.
    """
    row_hash = xxhash64(*docs.columns)
    size = octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES
    sizes = docs.groupBy(row_hash).agg(
        F.sum(size).alias("in_all"), F.max(size).alias("once")
    )
    n_bytes, duplicate_bytes = (
        n or 0 for n in sizes.selectExpr("sum(in_all)", "max(in_all - once)").first()
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    if duplicate_bytes <= block_bytes:
        return Blocks(
            docs.withColumn("block", pmod(row_hash, lit(n_blocks))), n_blocks, n_bytes
        )
    block_by_position = pmod(xxhash64(monotonically_increasing_id()), lit(n_blocks))
    return Blocks(
        materialize(docs.withColumn("block", block_by_position)), n_blocks, n_bytes
    )


def map_with_corpus_counts(
    blocks: Blocks,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    key_bits: int = 64,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Apply ``map_fn(block, totals)`` to each block and return the resulting rows.

    ``count_fn(block)`` returns the block's distinct ``key_bits``-bit hashes in ascending order, and their local
    counts. ``totals`` holds those counts summed over all blocks, in the same order. Each block, relay or range
    exchanges data with at most roughly ``max_fan_out`` others; this setting doesn't affect the totals.
    """
    plan = _ShufflePlan.between(blocks.n_blocks, key_bits, max_fan_out)

    def count_block(block: pa.Table) -> pa.Table:
        return plan.parcels(block["block"][0], *count_fn(block))

    def map_block(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
        return map_fn(block, _unpack_totals(packed_totals))

    by_block = blocks.rows.groupBy("block")
    totals = _aggregate_totals(
        by_block.applyInArrow(count_block, _PARTIAL_COUNTS_SCHEMA), plan
    )
    return by_block.cogroup(totals.groupBy("sender")).applyInArrow(map_block, schema)


@dataclass(frozen=True)
class _ShufflePlan:
    """An aggregation tree whose leaves cover ``final_width`` hashes and whose relays split ranges ``fan_out`` ways."""

    final_width: int
    fan_out: int
    n_relays: int

    @classmethod
    def between(cls, n_blocks: int, key_bits: int, max_fan_out: int) -> _ShufflePlan:
        """Build the plan with the fewest hops from ``n_blocks`` blocks to the same number of key ranges."""
        if max_fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        n_hops = max(math.ceil(math.log(n_blocks, max_fan_out)), 1)
        return cls(
            (2**key_bits - 1) // n_blocks or 1,
            math.ceil(n_blocks ** (1 / n_hops)),
            n_hops - 1,
        )

    def parcels(
        self, sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Delta-encode ascending keys and pack them with their counts, one row per key range of the first hop."""
        ranges = (keys // np.uint64(self.final_width)).astype(
            np.int64
        ) // self.fan_out**self.n_relays
        offsets = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        return pa.table(
            {
                "sender": pa.repeat(sender, len(offsets[:-1])),
                "key_range": ranges[offsets[:-1]],
                "key_steps": _pack_integers(deltas, offsets),
                "counts": _pack_integers(counts, offsets),
            }
        )


class _MergedCounts:
    """Merged partial counts for one relay or range: distinct ascending ``keys`` and their summed ``counts``."""

    def __init__(self, partials: pa.Table) -> None:
        row_keys = [
            np.cumsum(deltas) for deltas in _unpack_integers(partials["key_steps"])
        ]
        self._addresses = partials.select(["sender", "key_range"])
        self._bounds = lengths_to_offsets(list(map(len, row_keys)))
        self.keys, self._key_no = np.unique(
            np.concatenate(row_keys), return_inverse=True
        )
        self.counts = np.bincount(
            self._key_no, np.concatenate(_unpack_integers(partials["counts"]))
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Return one row of packed totals per input row, given ``totals`` aligned with ``keys``."""
        return self._addresses.append_column(
            "totals", _pack_integers(totals[self._key_no], self._bounds)
        )


def _aggregate_totals(partial_counts: DataFrame, plan: _ShufflePlan) -> DataFrame:
    """Return the global totals for the keys in each row of partial counts."""
    next_plan = replace(plan, n_relays=plan.n_relays - 1)

    def sum_counts(partials: pa.Table) -> pa.Table:
        merged = _MergedCounts(partials)
        return merged.answers(merged.counts)

    def forward_counts(partials: pa.Table) -> pa.Table:
        merged = _MergedCounts(partials)
        return next_plan.parcels(partials["relay"][0], merged.keys, merged.counts)

    def distribute_totals(partials: pa.Table, packed_totals: pa.Table) -> pa.Table:
        return _MergedCounts(partials).answers(_unpack_totals(packed_totals))

    if not plan.n_relays:
        return partial_counts.groupBy("key_range").applyInArrow(
            sum_counts, _TOTALS_SCHEMA
        )
    by_relay = partial_counts.selectExpr(
        "*", f"sender DIV {plan.fan_out} AS relay"
    ).groupBy("relay", "key_range")
    totals = _aggregate_totals(
        by_relay.applyInArrow(forward_counts, _PARTIAL_COUNTS_SCHEMA), next_plan
    )
    relay_totals = totals.selectExpr(
        "*", f"key_range DIV {plan.fan_out} AS wide_range"
    ).groupBy("sender", "wide_range")
    return by_relay.cogroup(relay_totals).applyInArrow(
        distribute_totals, _TOTALS_SCHEMA
    )


def _unpack_totals(packed_totals: pa.Table) -> np.ndarray:
    totals = _unpack_integers(packed_totals.sort_by("key_range")["totals"])
    return np.concatenate([np.empty(0, np.uint64), *totals]).view(np.int64)


def _pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte-shuffle and compress each slice. Grouping bytes by significance makes small integers compress well."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    chunks = (
        planes[:, start:stop].tobytes() for start, stop in pairwise(offsets.tolist())
    )
    return pa.array([compressor.compress(chunk) for chunk in chunks], pa.binary())


def _unpack_integers(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(packed), np.uint8)
        for packed in column.to_pylist()
    )
    return [
        np.ascontiguousarray(plane.reshape(8, -1).T).view("<u8").ravel()
        for plane in planes
    ]
