"""Encode texts as distinct sampled SentencePiece segmentations for subword regularization, and decode them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    lit,
    sha2,
    size,
    when,
    xxhash64,
)

from ictalwatch.llm import batches
from ictalwatch.llm.documents import split_copies_into_chunks, sanitize_text
from ictalwatch.llm.lattice import SegmentationSampler
from ictalwatch.llm.vocabulary import Vocabulary

_SAMPLE_SCHEMA = (
    "sample_no BIGINT, ids ARRAY<INT>, log_prob DOUBLE, log_inclusion DOUBLE"
)


def sample_encodings(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int | Column = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text, or all of them if fewer exist.

    Returns one row per sample: ``doc_id``, ``text_sha256``, ``sample_no`` (0-based draw order), the piece ``ids``,
    ``log_prob`` (natural log-probability among all segmentations of the text) and ``log_inclusion`` (log inclusion
    probability). Weighting samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all
    segmentations. A higher ``alpha`` favors the most likely segmentation, and 0 samples uniformly.

    Samples depend only on the text, ``doc_id`` and ``seed``, so retries and duplicate rows give identical results.
    Null text is treated as empty and yields one sample with no ids. A null ``n_samples`` is treated as 0. Other
    columns are ignored.
    """
    requests = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        lit(n_samples).cast("int").alias("n_samples"),
    )
    requests = requests.filter("n_samples > 0").withColumn(
        "first_no", lit(0).cast("bigint")
    )
    return _encode(requests, vocabulary, alpha, seed, fill_up=False)


def sample_encoding_per_row(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    lot_repeats: int = 64,
) -> DataFrame:
    """Like ``sample_encodings``, but draw one sample per row, giving duplicate rows different segmentations.

    If a text has fewer segmentations than duplicates, they are reused so that no row is dropped. Each search handles
    a chunk of up to ``lot_repeats`` duplicates. Further chunks are sampled independently by other tasks, so
    segmentations may repeat across chunks.
    """
    copy_counts = docs.groupBy("doc_id", sanitize_text().alias("text")).agg(
        count("*").alias("copies")
    )
    requests = split_copies_into_chunks(copy_counts, lot_repeats).withColumnsRenamed(
        {"copies": "n_samples", "copies_before": "first_no"}
    )
    return _encode(requests, vocabulary, alpha, seed, fill_up=True)


def with_round_trip_check(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_pieces`` and a ``round_trip`` flag indicating whether the ids decode to exactly the original text."""
    round_trip = sha2(decode("ids", vocabulary), 256) == col("text_sha256")
    return samples.withColumns(
        {"n_pieces": size("ids").cast("bigint"), "round_trip": round_trip}
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Null ids, out-of-vocabulary ids and control pieces are skipped. Invalid UTF-8 bytes become replacement
    characters.
    """
    surfaces = pa.array([*vocabulary.surfaces, b""], pa.large_binary())
    prefix = vocabulary.prefix

    def decode_ids(id_arrays: pa.Array) -> pa.Array:
        flat_ids = id_arrays.flatten().fill_null(-1).to_numpy()
        # View ids as unsigned so that all out-of-vocabulary ids, including negatives, clamp to the empty last entry.
        data, piece_offsets = batches.to_utf8_buffer(
            surfaces.take(np.minimum(flat_ids.view(np.uint32), len(surfaces) - 1))
        )
        offsets = piece_offsets[
            batches.lengths_to_offsets(
                pc.list_value_length(id_arrays).fill_null(0).to_numpy()
            )
        ]
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(prefix)
            for start, end in pairwise(offsets)
        ]
        return pa.array(
            texts, pa.string(), mask=id_arrays.is_null().to_numpy(zero_copy_only=False)
        )

    return arrow_udf(decode_ids, "STRING")(
        (col(ids) if isinstance(ids, str) else ids).cast("array<int>")
    )


def _encode(
    requests: DataFrame, vocabulary: Vocabulary, alpha: float, seed: int, fill_up: bool
) -> DataFrame:
    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = SegmentationSampler(vocabulary, alpha)
        for batch in batches.slice_batches(record_batches):
            n_samples = batch["n_samples"].to_numpy()
            samples_by_text = list(
                sampler.sample(batch["text"], batch["seed"].to_numpy(), n_samples)
            )
            if fill_up:
                samples_by_text = [
                    list(islice(cycle(samples), n))
                    for samples, n in zip(samples_by_text, n_samples)
                ]
            row_idx, sample_idx = batches.offsets_to_indices(
                batches.lengths_to_offsets(
                    [len(samples) for samples in samples_by_text]
                )
            )
            ids, log_probs, log_inclusions = zip(
                *(sample for samples in samples_by_text for sample in samples)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "text_sha256": batch["text_sha256"].take(row_idx),
                    "sample_no": batch["first_no"].to_numpy()[row_idx] + sample_idx,
                    "ids": batches.list_array(
                        np.concatenate(ids),
                        batches.lengths_to_offsets(
                            [len(piece_ids) for piece_ids in ids]
                        ),
                    ),
                    "log_prob": np.array(log_probs),
                    "log_inclusion": np.array(log_inclusions),
                }
            )

    text = col("text")
    prepared_df = requests.select(
        col("doc_id").cast("bigint"),
        sha2(text, 256).alias("text_sha256"),
        when(text == "", text)
        .otherwise(concat(lit(vocabulary.prefix), text))
        .alias("text"),
        xxhash64(lit(seed), col("doc_id").cast("bigint"), "first_no").alias("seed"),
        "first_no",
        "n_samples",
    )
    return prepared_df.mapInArrow(
        encode_partition, f"doc_id BIGINT, text_sha256 STRING, {_SAMPLE_SCHEMA}"
    )
