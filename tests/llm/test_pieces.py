"""Test that sampled segmentations are distinct, correctly distributed, reproducible and decode to the input text."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from ictalwatch.llm import corpus, pieces, queries
from ictalwatch.llm.lattice import SegmentationSampler
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)

ALPHA = 0.1


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.piece_vocabulary()


def all_segmentations(vocabulary, text):
    """Return every segmentation of ``text`` with its probability. The text must not require byte fallback."""
    piece_ids = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces)
        if piece_id > vocabulary.byte_ids.max()
    }

    def segment(suffix):
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_ids
        ]
        return (
            [
                (piece_ids[prefix], *tail)
                for prefix in prefixes
                for tail in segment(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probs[list(ids)].sum())
        for ids in segment(text.encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample_segmentations(vocabulary, text, n_seeds, k):
    return list(
        SegmentationSampler(vocabulary, ALPHA).sample(
            pa.array([text] * n_seeds), np.arange(n_seeds), np.full(n_seeds, k)
        )
    )


def test_exhaustive_sampling_returns_each_segmentation_once(vocabulary):
    expected = all_segmentations(vocabulary, " the cat")
    (samples,) = sample_segmentations(vocabulary, " the cat", 1, len(expected) + 5)
    assert len(samples) == len(expected) > 20
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)
    assert all(sample.log_inclusion == 0 for sample in samples)


def test_samples_without_replacement_and_inclusion_weights_correct_bias(vocabulary):
    probs = all_segmentations(vocabulary, " to it")
    n = 5000
    draws = sample_segmentations(vocabulary, " to it", n, 3)
    second_draw_probs = {
        ids: sum(
            p * probs[ids] / (1 - p)
            for first_ids, p in probs.items()
            if first_ids != ids
        )
        for ids in probs
    }
    for draw_index, expected in enumerate((probs, second_draw_probs)):
        observed_counts = Counter(tuple(samples[draw_index].ids) for samples in draws)
        assert all(
            abs(observed_counts[ids] - n * p) < 4.5 * math.sqrt(n * p)
            for ids, p in expected.items()
        )

    weighted_lengths = [
        math.exp(sample.log_prob - sample.log_inclusion) * len(sample.ids)
        for samples in draws
        for sample in samples
    ]
    assert sum(weighted_lengths) / n == pytest.approx(
        sum(p * len(ids) for ids, p in probs.items()), rel=0.04
    )


def test_lattice_deduplicates_shared_suffixes(vocabulary):
    sampler = SegmentationSampler(vocabulary, ALPHA)
    words = sampler._words(pa.array([text or "" for _, text in edge_case_rows()]))[
        0
    ].dictionary
    suffixes = {
        word[start:] for word in words.to_pylist() for start in range(len(word))
    }
    assert len(np.unique(sampler._lattice(words).source)) == len(suffixes)


@pytest.mark.parametrize("text", [" sing ring", " at cat,at", " bad bed"])
def test_words_with_shared_suffixes_keep_all_segmentations(vocabulary, text):
    expected = all_segmentations(vocabulary, text)
    (samples,) = sample_segmentations(vocabulary, text, 1, len(expected) + 5)
    assert len(samples) == len(expected) > 20
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)


def test_edge_case_rows_round_trip_and_match_sentencepiece_decoding(spark, vocabulary):
    rows = edge_case_rows()
    samples_df = pieces.sample_encodings(
        create_documents_df(spark, rows), vocabulary, n_samples=3
    )
    actual = (
        pieces.with_round_trip_check(samples_df, vocabulary)
        .withColumn("text", pieces.decode("ids", vocabulary))
        .collect()
    )
    processor = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], corpus.SENTENCEPIECE_MODEL)
    )
    assert all(
        row.round_trip and processor.decode(row.ids) == row.text
        for row in actual
        if row.ids
    )
    assert {(row.doc_id, row.text) for row in actual} == {
        (doc_id, text or "") for doc_id, text in rows
    }
    assert [
        (row.log_prob, row.log_inclusion, row.round_trip)
        for row in actual
        if not row.ids
    ] == [(0, 0, True)] * 2
    assert len({tuple(row.ids) for row in actual if len(row.text) > 100_000}) == 3


def test_samples_depend_on_id_and_seed_but_not_partitioning(spark, vocabulary):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 5, 60)) for doc_id in range(20)]
    )

    def collect_encodings(df, seed=0):
        return sort_rows(pieces.sample_encodings(df, vocabulary, seed=seed).collect())

    baseline = collect_encodings(docs)
    assert (
        baseline
        == collect_encodings(docs.repartition(4))
        != collect_encodings(docs, seed=1)
    )
    assert len({tuple(row[3]) for row in baseline}) == 40


def test_duplicate_rows_get_one_sample_each(spark, vocabulary):
    docs = create_documents_df(
        spark, [(1, "the same sentence")] * 3 + [(2, None)] * 2 + [(None, "once")]
    )
    actual = pieces.sample_encoding_per_row(docs, vocabulary).collect()
    assert Counter(row.doc_id for row in actual) == {1: 3, 2: 2, None: 1}
    assert len({tuple(row.ids) for row in actual if row.doc_id == 1}) == 3


def test_hot_key_is_sampled_in_batches_across_partitions(spark, vocabulary):
    samples_df = pieces.sample_encoding_per_row(
        create_documents_df(spark, [(1, generate_text(2, 80))] * 500),
        vocabulary,
        lot_repeats=16,
    )
    actual = (
        pieces.with_round_trip_check(samples_df, vocabulary)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.sample_no for row in actual) == list(range(500))
    assert len({tuple(row.ids) for row in actual if row.round_trip}) == 500
    assert len({row.task for row in actual}) > 2


def test_decode_skips_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.surfaces.index(b" the")
    lead_byte_id = vocabulary.byte_ids[0xC3]
    ids_df = spark.sql(
        f"VALUES (array(1, {word_id}, NULL, -7, 99999, {word_id}, 2)), (array({lead_byte_id})), (array()), (NULL)"
    )
    texts = [
        row[0] for row in ids_df.select(pieces.decode("col1", vocabulary)).collect()
    ]
    assert texts == ["the the", "\ufffd", "", None]


def test_empty_input_returns_no_samples(spark, vocabulary):
    assert (
        pieces.sample_encodings(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_query_round_trips_every_document(spark, corpus_dir, corpus_db):
    summary_df = queries.sampled_pieces(spark, corpus_dir).selectExpr(
        "every(round_trip)",
        "count(DISTINCT doc_id)",
        "count(DISTINCT doc_id, ids)",
        "count(*)",
    )
    [(n_documents,)] = corpus_db.sql("SELECT count(*) FROM documents").fetchall()
    assert tuple(summary_df.first()) == (
        True,
        n_documents,
        2 * n_documents,
        2 * n_documents,
    )
