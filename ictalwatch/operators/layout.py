"""Helpers that change a DataFrame's execution plan without changing its data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from ictalwatch.session import shuffle_partitions

# Large enough for the requests or replays of about two million tapes.
_MAX_BROADCAST_BYTES = 192 << 20


def flatten_struct_once(
    frame: DataFrame, struct_col: Column, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and the fields of an expensive struct, evaluating the struct once per row.

    Predicate pushdown inlines projected expressions into filters, so parsing and then filtering would parse each
    row at least twice. The generator acts as a pushdown barrier.
    """
    return frame.select(*keep, array(struct_col).alias("_fields")).select(
        *keep, inline_outer("_fields")
    )


def repartition_small_scan(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them fully.

    Intended for rows that cost far more to process than to read. Large inputs have enough splits and aren't shuffled.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, *keys)
        if scan_df.rdd.getNumPartitions() < 2 * cores
        else scan_df
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a low-cardinality ``lookup``, salting the join keys to handle skew.

    Spark broadcasts the lookup if it is small enough. Otherwise the salt, a hash of the ``by`` column, spreads each
    key's rows across all tasks. Lookup rows are replicated once per salt value.
    """
    n_salts = shuffle_partitions(df.sparkSession)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(by), lit(n_salts)))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_fits(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``lookup`` is within the limit; otherwise let Spark plan the join.

    Broadcasting avoids shuffling much larger rows, such as whole files, on the other side of the join.
    """
    n_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(lookup) if n_bytes <= _MAX_BROADCAST_BYTES else lookup


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost blocks can be recomputed.

    Spark 4.1 fails on a cached micro-batch that reports an output ordering; a generator clears that ordering.
    """
    if frame.is_cached:
        yield frame
        return
    cached_df = flatten_struct_once(frame, struct("*"), keep=[]).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
