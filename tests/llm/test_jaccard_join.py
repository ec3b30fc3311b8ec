"""Test that the Jaccard self-join matches an all-pairs comparison, regardless of how work is split across tasks."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from ictalwatch.llm import queries, sql
from ictalwatch.llm.components import connected_components
from ictalwatch.llm.jaccard_join import TaskLimits, JaccardSelfJoin
from ictalwatch.llm.shingle_sets import SimilarityConfig
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    get_shingles,
)


def near_duplicate_rows():
    """Build rows with near-threshold variants, an overlap chain, truncated and exact duplicates, and a common prefix."""
    rng = random.Random(8)
    base_words = generate_text(2, 120).split()
    variants = [
        " ".join(
            f"edit{i}" if i in edit_positions else word
            for i, word in enumerate(base_words[: rng.randint(100, 120)])
        )
        for edit_positions in (
            rng.sample(range(0, 120, 12), rng.randint(0, 4)) for _ in range(90)
        )
    ]
    chain_words = generate_text(3, 300).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    truncated_texts = [
        generate_text(4, n_words) for n_words in (84, 83, 104, 104, 92, 102, 60, 40)
    ]
    common_prefix_texts = [
        f"{generate_text(5, 80)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 130)
    ]
    texts = variants + chain + truncated_texts + common_prefix_texts
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }
    return labels


@pytest.mark.parametrize(
    ("similarity", "loads"),
    [
        (SimilarityConfig(), TaskLimits()),
        (SimilarityConfig(3, 90), TaskLimits(block_bytes=30_000, lot_sets=6)),
    ],
    ids=["whole cells", "small lots"],
)
def test_links_and_components_match_brute_force(spark, similarity, loads):
    rows = near_duplicate_rows()
    shingle_sets = [
        frozenset(get_shingles(text, similarity.shingle_words)) for _, text in rows
    ]
    links = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.min_percent * len(a | b)
    }
    labels = reference_component_labels(range(len(rows)), links)
    member_ids = [
        [rows[j][0] for j in labels if labels[j] == labels[i]] for i in labels
    ]
    docs = create_documents_df(spark, rows)
    join = JaccardSelfJoin(docs, similarity, loads)
    expected = [
        (row[0], len(shingles), min(group), len(group))
        for row, shingles, group in zip(rows, shingle_sets, member_ids)
    ]
    assert sort_rows(join.components().collect()) == sort_rows(expected)

    canonical_ids = [
        min(row[0] for row, other in zip(rows, shingle_sets) if other == shingles)
        for shingles in shingle_sets
    ]
    canonical_links = {
        (*sorted([canonical_ids[i], canonical_ids[j]]), jaccard)
        for (i, j), jaccard in links.items()
    }
    assert sort_rows(join.links().collect()) == sort_rows(
        link for link in canonical_links if link[2] < 1
    )
    expected_copies = [
        (row[0], canonical_id if shingles else row[0])
        for row, shingles, canonical_id in zip(rows, shingle_sets, canonical_ids)
    ]
    assert sort_rows(join.copies().collect()) == sort_rows(expected_copies)
    link_counts = [
        (row[0], sum(i in link for link in links)) for i, row in enumerate(rows)
    ]
    assert sort_rows(join.link_counts().collect()) == sort_rows(link_counts)
    expected_with_counts = [
        (*row, n_links) for row, (_, n_links) in zip(expected, link_counts)
    ]
    assert sort_rows(join.components(count_links=True).collect()) == sort_rows(
        expected_with_counts
    )


def test_retains_one_unchanged_row_per_component(spark):
    rows = [
        (5, generate_text(1, 104)),
        (3, generate_text(1, 84)),
        (3, generate_text(1, 84)),
        (None, generate_text(1, 100)),
        (4, generate_text(1, 60)),
    ]
    docs = create_documents_df(spark, [*rows, (6, None), (7, "")])
    expected_df = docs.filter("doc_id IN (3, 4, 6, 7)").distinct()
    assert sort_rows(JaccardSelfJoin(docs).survivors().collect()) == sort_rows(
        expected_df.collect()
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardSelfJoin(create_documents_df(spark, [])).components().collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(199, leaf) for leaf in range(100, 199)]
        + [(500, 500)]
    )
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["one", "other"])
    )
    labels = dict(connected_components(edges_df).collect())
    components = sorted(
        sorted(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    )
    assert components == [list(range(41)), list(range(100, 200)), [500]]


def test_query_counts_direct_links_per_row(spark, tmp_path):
    rows = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 108)),
        (2, generate_text(1, 108)),
        (None, generate_text(1, 116)),
        (1, None),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.near_copies(spark, str(tmp_path)).select(
        "doc_id", "component_size", "n_links"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        [(1, 4, 2), (2, 4, 3), (2, 4, 3), (None, 4, 2), (1, 1, 0)]
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus_db):
    expected = corpus_db.sql(sql.load_statement("near_copies")).fetchall()
    assert sort_rows(queries.near_copies(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
