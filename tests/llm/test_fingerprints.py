"""Test that sketches are exact for short texts, within sampling error for long ones, and merge as set unions."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from ictalwatch.llm import fingerprints
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    get_shingles,
)


def compare_fingerprints(spark, pairs):
    texts = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["one", "other"]))
    sketches = texts.select(
        *(fingerprints.build_sketch(name).alias(name) for name in texts.columns)
    )
    return sketches.select(
        fingerprints.estimate_jaccard("one", "other"),
        fingerprints.estimate_containment("one", "other"),
        fingerprints.estimate_distinct_shingles("one"),
    ).collect()


def reference_comparison(left, right):
    left = get_shingles(left, 5)
    right = get_shingles(right, 5)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_short_texts_are_compared_exactly(spark):
    pairs = [
        (generate_text(1, 100), generate_text(1, 60) + " " + generate_text(2, 30)),
        ("A  b", "a\nB"),
        ("a b", "a b c"),
        ("x " * 900, "x"),
    ]
    assert compare_fingerprints(spark, pairs) == [
        pytest.approx(reference_comparison(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_within_sampling_error(spark):
    pairs = [
        (
            generate_text(seed, 5000),
            generate_text(seed, 250 * seed) + " " + generate_text(-seed - 99, 1000),
        )
        for seed in range(1, 21)
    ]
    for actual, expected in zip(
        compare_fingerprints(spark, pairs),
        (reference_comparison(*pair) for pair in pairs),
    ):
        assert actual[:2] == pytest.approx(expected[:2], abs=0.16)
        assert actual[2] == pytest.approx(expected[2], rel=0.3)


def test_texts_without_words_have_empty_sketches(spark):
    assert compare_fingerprints(spark, [(None, " "), ("", "a"), ("a", None)]) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(7, 9000).split()
    rows = [
        (1, " ".join(words[start : start + 1004])) for start in range(0, 9000, 1000)
    ]
    docs = create_documents_df(spark, [*rows, (2, " ".join(words)), (None, None)])
    merged = dict(
        fingerprints.merge_sketches_by_key(
            docs.withColumn("sketch", fingerprints.build_sketch("text")), ["doc_id"]
        ).collect()
    )
    assert (
        merged[1] == merged[2] == sorted(set(merged[2]))
        and len(merged[2]) == fingerprints.K
    )
    assert merged[None] == []


def test_edge_case_rows_have_one_hash_per_shingle_up_to_k(spark):
    rows = edge_case_rows()
    hex_length = length(
        fingerprints.sketch_to_hex(fingerprints.build_sketch("text", k=16))
    )
    lengths = [
        row[0] for row in create_documents_df(spark, rows).select(hex_length).collect()
    ]
    assert lengths == [16 * min(len(get_shingles(text, 5)), 16) for _, text in rows]


def test_merging_empty_input_returns_no_sketches(spark):
    sketches = create_documents_df(spark, []).withColumn(
        "sketch", fingerprints.build_sketch("text")
    )
    assert fingerprints.merge_sketches_by_key(sketches, ["source"]).collect() == []
