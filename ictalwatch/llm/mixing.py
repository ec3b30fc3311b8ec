"""Mix sources to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy counts. All
intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Each copy count
is therefore the expected value rounded up or down. Documents are ordered by size, so a source's sampled word count
differs from its target by at most the length of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ictalwatch.llm.documents import row_key, replicate_rows, split_words
from ictalwatch.llm.ranks import with_row_offset
from ictalwatch.session import materialize

# Use exact decimals for interval positions so that rounding errors can't produce an extra copy.
_POSITION_TYPE = "decimal(18, 12)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, with sources sorted by code point and nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked_df = with_row_offset(
        sources, [], struct(isnull("source").alias("is_null"), "source")
    )
    weight_idx = (col("rows_before") % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    ``size`` is a row's word count. The budget, ``budget_share`` of all words, is allocated in proportion to ``weights``
    (``source``, ``weight``). Each ``target`` is capped at ``max_repeats`` times ``source_size``, and the excess is
    redistributed to the other sources. The output also includes ``doc_id``, ``source`` and ``row_key``, and is
    deterministic given the data and seed.

    Null text has no words. A null source is treated as a regular source. Sources with no words or no positive weight
    get no copies, and multiple weights for a source are summed. Duplicate rows count as separate documents. Other
    columns are ignored.
    """
    doc_sizes = materialize(
        docs.select(
            _row_key().alias("row_key"),
            "source",
            size(split_words()).cast("bigint").alias("size"),
        )
    )
    sources = materialize(
        doc_sizes.unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy(col("source").alias("name"))
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    target = _target_word_count(sources, budget_share, max_repeats)
    expected_copies = coalesce(try_divide(target, "source_size"), lit(0)).cast(
        _POSITION_TYPE
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**12)) / 10**12).cast(
        _POSITION_TYPE
    )
    # The expected copy count is constant within a source, so the prefix sum reduces to a multiplication.
    start = offset + col("rows_before").cast("decimal(16, 0)") * expected_copies
    copies = (floor(start + expected_copies) - floor(start)).cast("bigint")

    ranked_df = with_row_offset(
        doc_sizes,
        ["source"],
        struct("size", xxhash64(lit(seed), "row_key").alias("lot")),
    )
    return ranked_df.join(sources, col("source").eqNullSafe(col("name"))).select(
        "row_key",
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        target.alias("target"),
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate the rows of ``docs``, unchanged, according to the copy counts from ``plan_mix``."""
    return replicate_rows(
        docs, _row_key(), plan_mix(docs, weights, budget_share, max_repeats, seed)
    )


def _row_key() -> Column:
    return row_key("text", "source")


def _target_word_count(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> Column:
    """Compute each source's target word count, iteratively redistributing the excess from capped sources."""
    max_words = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        new_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if new_rate is None or new_rate <= words_per_weight:
            return least(col("weight") * words_per_weight, max_words)
        words_per_weight = new_rate
