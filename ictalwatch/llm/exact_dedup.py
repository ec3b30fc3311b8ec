"""Exact deduplication using Grace hashing.

Records are partitioned by text digest into buckets, which Spark spills as shuffle files. A bucket that fits in memory
is deduplicated with an open-addressing hash table that compares full texts, so digest collisions can't cause false
matches.

Oversized buckets are repartitioned recursively. Hashing can't separate duplicates of the same text, so these buckets
are partially deduplicated first: each record gets a surrogate id and is spilled to the shared directory, and the bucket
is split by that id, independently of ``doc_id``, into chunks that fit in memory. Each chunk is deduplicated separately,
and only its retained records go on to the next recursion level, which uses a different hash seed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from ictalwatch.llm.documents import sanitize_text
from ictalwatch.session import materialize

BUCKET_BYTES = 16 << 20
_RECORD_OVERHEAD_BYTES = 256
# A bucket can hold at least this many records regardless of text length, so every recursion level makes progress.
_MIN_RECORDS = 16
_MAX_LEVELS = 16
# Surrogate ids of a spilled record and of the canonical record retained in its place.
_SPILL_ID_COLUMNS = "record_no", "keeper_no"
# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = re.compile(r"\s(?:\s+|(?<! ))", re.ASCII)


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Each input row is returned in the struct ``row`` to avoid column name collisions, along with its group's ``keep_id``
    (the minimum ``doc_id``), ``group_size``, the ``digest`` of the normalised text, and ``kept``, which is true for
    exactly one row per group, even if that row is repeated. Null text is treated as empty. A null id is kept only if
    its group has no non-null id. Each task holds one bucket of about ``bucket_bytes`` of text at a time.
    """
    records = docs.select(
        struct("*").alias("row"),
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        digest(
            regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE.pattern, " ")
        ).alias("digest"),
        lit(True).alias("kept"),
        *(lit(None).cast("bigint").alias(name) for name in _SPILL_ID_COLUMNS),
    )
    return _deduplicate(records, bucket_bytes, level=0).drop(*_SPILL_ID_COLUMNS)


def drop_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as ``kept``, unchanged."""
    return find_duplicates(docs, bucket_bytes).filter("kept").select("row.*")


def _deduplicate(records: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Resolve each record's final group. An input record represents ``group_size`` rows and has their minimum id."""
    text = sanitize_text("row.text")
    slot_hash = xxhash64(lit(level), "digest").alias("slot_hash")
    cost = least(
        octet_length(text) + _RECORD_OVERHEAD_BYTES,
        lit(math.ceil(bucket_bytes / _MIN_RECORDS)),
    )
    costs = materialize(records.select(slot_hash, cost.alias("cost")))
    # Target a 25% load factor so that few buckets overflow by chance.
    n_buckets = 1 + 4 * (costs.agg(F.sum("cost")).first()[0] or 0) // bucket_bytes
    bucket = pmod("slot_hash", lit(n_buckets)).alias("bucket")
    bucket_sizes = costs.groupBy(bucket).agg(
        ceil(F.sum("cost") / bucket_bytes).alias("n_pieces")
    )
    oversized_buckets = materialize(bucket_sizes.filter("n_pieces > 1"))

    def deduplicate_groups(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .applyInArrow(_merge_equal_texts, df.schema)
            .select(records.columns)
        )

    bucketed = records.select("*", slot_hash).select("*", bucket)
    if oversized_buckets.isEmpty():
        return deduplicate_groups(bucketed, "bucket")
    if level == _MAX_LEVELS:
        raise ValueError("more different texts share a digest than a bucket holds")
    resolved = deduplicate_groups(
        bucketed.join(oversized_buckets, "bucket", "left_anti"), "bucket"
    )

    overflow = bucketed.join(oversized_buckets, "bucket")
    if level == 0:
        overflow = materialize(
            overflow.withColumn("record_no", monotonically_increasing_id())
        )
    chunked = overflow.withColumn(
        "piece", pmod(xxhash64(lit(level), "record_no"), "n_pieces")
    )
    spilled = materialize(deduplicate_groups(chunked, "bucket", "piece"))
    retained = materialize(
        _deduplicate(spilled.filter("kept"), bucket_bytes, level + 1)
    )
    return resolved.unionByName(retained).unionByName(
        _propagate_final_groups(spilled.filter("NOT kept"), retained)
    )


def _propagate_final_groups(duplicates: DataFrame, retained: DataFrame) -> DataFrame:
    """Assign each duplicate the final ``keep_id`` and ``group_size`` of the record retained in its place."""
    groups = retained.selectExpr("record_no AS keeper_no", "keep_id", "group_size")
    return duplicates.drop("keep_id", "group_size").join(groups, "keeper_no")


def _merge_equal_texts(bucket: pa.Table) -> pa.Table:
    """Mark a bucket's duplicates with a linear-probing hash table, inserting in id order to keep the minimum id."""
    texts = (
        pc.struct_field(bucket["row"], "text").cast(pa.large_binary()).fill_null(b"")
    )
    hashes = bucket["slot_hash"].to_pylist()

    def texts_match(*indices: int) -> bool:
        left, right = (texts[idx].as_py().decode(errors="replace") for idx in indices)
        return left == right or _IRREGULAR_WHITESPACE.sub(
            " ", left
        ) == _IRREGULAR_WHITESPACE.sub(" ", right)

    slots: list[int | None] = [None] * (2 * len(bucket))
    canonical_idx = np.empty(len(bucket), np.int64)
    for idx in pc.sort_indices(bucket["keep_id"]).to_pylist():
        # The bucket was assigned by hash modulo, so use the upper 32 bits for the slot.
        slot = (hashes[idx] >> 32) % len(slots)
        while (stored := slots[slot]) is not None and not (
            hashes[stored] == hashes[idx] and texts_match(stored, idx)
        ):
            slot = (slot + 1) % len(slots)
        canonical_idx[idx] = slots[slot] = idx if stored is None else stored

    updated_cols = {
        "keep_id": bucket["keep_id"].take(canonical_idx),
        "group_size": np.bincount(
            canonical_idx, bucket["group_size"].to_numpy()
        ).astype(np.int64)[canonical_idx],
        "kept": canonical_idx == np.arange(len(bucket)),
        "keeper_no": bucket["record_no"].take(canonical_idx),
    }
    return pa.table(
        {name: updated_cols.get(name, bucket[name]) for name in bucket.column_names},
        bucket.schema,
    )
