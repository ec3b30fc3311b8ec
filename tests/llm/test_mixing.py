"""Test that sources reach their target sizes and each document gets its expected copy count, rounded up or down."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from ictalwatch.llm import mixing, queries
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_rows, tokenize

_RNG = random.Random(5)
_SOURCES = ["web"] * 20 + ["Books", "news", "news", "news", "émigré", None, None]
ROWS = [
    (key, "w " * int(_RNG.lognormvariate(4, 1)), None, _RNG.choice(_SOURCES))
    for key in range(600)
]
ROWS += [(*row, None, "odd") for row in edge_case_rows()] + [
    (700, " ", None, "blank"),
    (701, "a b", None, "tiny"),
]


def reference_targets(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in pending_sources
            if allocations[source] > 3 * sizes[source]
        }
        targets |= capped_targets or allocations
        remaining_budget -= sum(capped_targets.values())
    return targets


def assert_follows_weights(plan, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(tokenize(text))
    targets = reference_targets(
        sizes,
        dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
        ),
    )
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (row[0], len(tokenize(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        expected_copies = target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_plan_follows_weights_and_mix_matches_plan(spark):
    docs = create_documents_df(spark, ROWS)
    weights = mixing.assign_round_robin_weights(docs, [5, 2, 1])
    plan = mixing.plan_mix(docs, weights).collect()
    assert_follows_weights(plan, ROWS)
    assert {row.copies for row in plan} == {0, 1, 2, 3}

    mixed_rows = mixing.mix_sources(docs.repartition(5), weights).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert set(mixed_rows) <= set(docs.collect())


def test_unweighted_sources_get_no_copies_and_max_repeats_can_leave_budget_unused(
    spark,
):
    docs = create_documents_df(
        spark, [(1, "a b", None, "x"), (2, "c " * 50, None, "y"), (3, "d", None, "z")]
    )
    weights = spark.sql(
        "VALUES ('x', 1), ('y', NULL), ('gone', 9) AS weights (source, weight)"
    )
    plan = mixing.plan_mix(docs, weights, max_repeats=4).select(
        "doc_id", "target", "copies"
    )
    assert sort_rows(plan.collect()) == [(1, 8.0, 4), (2, 0.0, 0), (3, 0.0, 0)]


def test_copies_of_hot_key_are_spread_across_partitions(spark):
    docs = create_documents_df(
        spark, [(1, "again", None, "x")] * 5000 + [(2, "once", None, "x")]
    )
    mixed_df = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, [1]), budget_share=3
    )
    mixed_rows = mixed_df.selectExpr("doc_id", "spark_partition_id() AS task").collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 15_000, 2: 3}
    assert len({row.task for row in mixed_rows if row.doc_id == 1}) > 2


def test_empty_input_returns_empty_mix(spark):
    docs = create_documents_df(spark, [])
    assert (
        mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs, [1])).collect()
        == []
    )


def test_query_follows_weights(spark, corpus_dir, corpus_db):
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert_follows_weights(
        plan,
        corpus_db.sql("SELECT doc_id, text, lang, source FROM documents").fetchall(),
    )
    assert all(row.taken == row.size * row.copies for row in plan)
