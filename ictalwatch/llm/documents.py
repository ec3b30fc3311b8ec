"""Document helpers shared by all operators: text cleanup, word splitting, row keys and row replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from ictalwatch.session import materialize, shuffle_partitions

# In Spark regexes, whitespace is the ASCII space and the five characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_COPIES_PER_CHUNK = 1024


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` deterministic folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key(*content_cols: str) -> Column:
    """Build a compact row key from ``doc_id`` and a content hash, which disambiguates null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def replicate_rows(docs: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the sum of ``copies`` for its ``row_key`` in ``plan``.

    Planning uses compact keys, so the texts are shuffled only once, here. Rows are deduplicated by key first.
    """
    copy_counts = materialize(
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    unique_rows = docs.select(
        key.alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    selected = unique_rows.join(copy_counts, "row_key")
    if not copy_counts.filter(col("copies") > _COPIES_PER_CHUNK).isEmpty():
        selected = split_copies_into_chunks(selected, _COPIES_PER_CHUNK)
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def split_copies_into_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each row into chunks of at most ``chunk_size`` copies, with each chunk's offset in ``copies_before``.

    A row's first chunk isn't shuffled. The rest are repartitioned so that heavily replicated rows don't cause skew.
    """
    step = lit(chunk_size).cast("bigint")
    overflow = df.filter(col("copies") > step)
    overflow = overflow.withColumn(
        "copies_before", explode(sequence(step, col("copies") - 1, step))
    )
    repartitioned = overflow.repartition(
        shuffle_partitions(df.sparkSession), "copies_before"
    )
    chunks = df.withColumn("copies_before", lit(0).cast("bigint")).union(repartitioned)
    return chunks.withColumn(
        "copies", least(step, col("copies") - col("copies_before"))
    )
