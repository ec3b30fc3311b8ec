"""Test that exact deduplication matches on full text, even with bucket overflow and hash collisions."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from ictalwatch.llm import exact_dedup, queries, sql
from ictalwatch.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_rows

# Hot key: a third of the rows have the same text, differing only in whitespace.
ROWS = [
    (key, f"text {key % 70}" if key % 3 else "the" + " \t\n"[: 1 + key % 4] + "hot one")
    for key in range(300)
]
ROWS += edge_case_rows()


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_bytes": 4000}, {"digest": lambda text: length(text) % 2}],
    ids=["one bucket", "overflowing buckets", "colliding digests"],
)
def test_duplicate_groups_match_reference(spark, settings):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normalise_whitespace(text)].append(doc_id)
    actual = find_duplicates(create_documents_df(spark, ROWS), **settings).collect()
    assert sort_rows(
        (record.row.doc_id, record.row.text, record.keep_id, record.group_size)
        for record in actual
    ) == sort_rows(
        (
            doc_id,
            text,
            min(groups[normalise_whitespace(text)]),
            len(groups[normalise_whitespace(text)]),
        )
        for doc_id, text in ROWS
    )
    retained_counts = Counter(
        (normalise_whitespace(record.row.text), record.row.doc_id)
        for record in actual
        if record.kept
    )
    assert retained_counts == Counter((text, min(ids)) for text, ids in groups.items())


def test_splits_hot_key_with_null_or_duplicate_ids(spark, monkeypatch):
    original_merge = exact_dedup._merge_equal_texts

    def merge_with_size_check(bucket):
        assert len(bucket) < 200
        return original_merge(bucket)

    monkeypatch.setattr(exact_dedup, "_merge_equal_texts", merge_with_size_check)
    docs = create_documents_df(
        spark, [(None, "hot")] * 900 + [(7, "hot")] * 600 + [(None, "hut")] * 300
    )
    actual_df = find_duplicates(docs, bucket_bytes=26_000, digest=length).select(
        "row.text", "keep_id", "group_size", "kept"
    )
    assert Counter(map(tuple, actual_df.collect())) == {
        ("hot", 7, 1500, True): 1,
        ("hot", 7, 1500, False): 1499,
        ("hut", None, 300, True): 1,
        ("hut", None, 300, False): 299,
    }


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    docs = create_documents_df(
        spark,
        [(2, "a  b", "en", None), (1, "a\nb", None, "web"), (None, "a b"), (3, "A b")],
    )
    assert sort_rows(drop_duplicates(docs).collect()) == sort_rows(
        docs.filter("doc_id IN (1, 3)").collect()
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir, corpus_db):
    expected = corpus_db.sql(sql.load_statement("exact_copies")).fetchall()
    assert sort_rows(queries.exact_copies(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
