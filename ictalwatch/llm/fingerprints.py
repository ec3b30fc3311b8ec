"""Bottom-k text sketches, implemented with Spark built-in functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles, which makes it a uniform
sample drawn consistently across texts. Estimates have a standard error of about ``1 / sqrt(k)`` or less, and are exact
while sketches aren't full. Sketches must use the same ``k`` and shingle length to be compared or merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ictalwatch.llm.documents import split_words

K = 128
SHINGLE_WORDS = 5
_MAX_HASH = 2**63 - 1
_SHINGLES_PER_CHUNK = 2048


def build_sketch(
    text: Column | str, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the bottom-k sketch of the lowercased text.

    Text shorter than one shingle is treated as a single shingle. Text that is null or has no words gets an empty
    sketch. Long texts are hashed in chunks and merged incrementally to avoid holding all hashes in memory.
    """

    def sketch_words(words: Column) -> Column:
        n_shingles = greatest(size(words) - (shingle_words - 1), lit(1))

        def merge_chunk(acc: Column, start: Column) -> Column:
            positions = sequence(
                start, least(start + (_SHINGLES_PER_CHUNK - 1), n_shingles)
            )
            return merge_sketches(
                acc,
                transform(
                    positions,
                    lambda pos: _hash_shingle(F.slice(words, pos, shingle_words)),
                ),
                k,
            )

        empty = array().cast("array<bigint>")
        chunk_starts = sequence(lit(1), n_shingles, lit(_SHINGLES_PER_CHUNK))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _evaluate_once(split_words(lower(text)), sketch_words)


def merge_sketches(left: Column | str, right: Column | str, k: int = K) -> Column:
    """Merge two sketches into a sketch of the union of their sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = K
) -> DataFrame:
    """Merge row-level sketches into one ``sketch`` per value of ``keys``, such as a book or a source.

    Null keys are grouped like any other, and null sketches are treated as empty. A task emits at most ``k`` hashes
    per key.
    """
    key = struct(*keys).alias("key")
    hashes = sketches.select(key, explode_outer("sketch").alias("hash")).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.withColumn("place", rank).filter(col("place") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_jaccard(left: Column | str, right: Column | str, k: int = K) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, from 0 to 1. Two empty sketches return 1."""
    n_shared = size(array_intersect(left, right))
    n_union = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - n_shared
    )
    return coalesce(try_divide(n_shared, n_union), lit(1.0))


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = K
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 for an empty query, and null if the reference is so much larger that no query hash is in its range.
    """
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column | str, k: int = K) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    estimate = try_divide(lit((k - 1) * float(_MAX_HASH)), get(sketch, k - 1))
    return coalesce(estimate, size(sketch).cast("double"))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _hash_shingle(shingle: Column) -> Column:
    return shiftrightunsigned(xxhash64(shingle), 1)


def _count_comparable_hashes(
    sketch: Column | str, reference: Column | str, k: int
) -> Column:
    """Count the hashes in ``sketch`` up to the k-th hash of ``reference``, or all if ``reference`` isn't full."""
    threshold = coalesce(get(reference, k - 1), lit(_MAX_HASH))
    return size(F.filter(sketch, lambda value: value <= threshold))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]
