"""Test the n-gram automaton's scores against the smoothing formula applied to raw counts."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ictalwatch.llm import queries
from ictalwatch.llm.language_model import score_texts
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    tokenize,
)

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order, novelty):
        self.order, self.novelty = order, novelty
        ngrams = [ngram for text in texts for ngram in self.events(text)]
        self.counts = Counter(
            (history[start:], token)
            for history, token in ngrams
            for start in range(len(history) + 1)
        )
        self.history_counts = Counter(
            history[start:]
            for history, _ in ngrams
            for start in range(len(history) + 1)
        )
        self.kinds = {token for _, token in ngrams}

    def events(self, text):
        tokens = [START, *tokenize(text), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        count = self.counts[history, token]
        total = self.history_counts[history]
        if not history:
            return (count + 1) / (total + len(self.kinds) + 1)
        backoff_weight = self.novelty * math.sqrt(total)
        backoff_prob = self.probability(history[1:], token)
        return (
            (count + backoff_weight * backoff_prob) / (total + backoff_weight)
            if total
            else backoff_prob
        )

    def scores(self, text):
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(token in self.kinds for _, token in ngrams),
            self.history_counts[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores(scores_df, rows, model):
    expected = sort_rows((doc_id, *model.scores(text)) for doc_id, text in rows)
    assert sort_rows(scores_df.collect()) == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a b", ""], order=3, novelty=1.5)
    for history in [(), (START,), ("a",), ("a", "b"), ("c", "c"), ("new", "a")]:
        assert sum(
            model.probability(history, token) for token in [*model.kinds, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rows = [
        *(
            (doc_id, generate_text(doc_id, doc_id * 7, n_kinds=12))
            for doc_id in range(60)
        ),
        *edge_case_rows(),
    ]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order, novelty=1.5
    )
    scores_df = score_texts(
        create_documents_df(spark, rows),
        col("doc_id") % 3 > 0,
        order,
        novelty=1.5,
        block_bytes=20_000,
    )
    assert_scores(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
        ),
        rows,
        model,
    )


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_texts(
        create_documents_df(spark, [(1, "a b"), (2, None)]), lit(None)
    )
    assert sort_rows(scores_df.collect()) == [
        (1, False, 3, 0, 0.0, 0.0, 0),
        (2, False, 1, 0, 0.0, 0.0, 0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_texts(create_documents_df(spark, []), lit(True)).collect() == []


def test_query_holds_out_one_seventh_of_documents(spark, corpus_dir, corpus_db):
    rows = corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = spark.createDataFrame(
        queries.language_model_scores(spark, corpus_dir).toArrow()
    )
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids],
        order=2,
        novelty=50,
    )
    assert_scores(scores_df.drop("held_out", "perplexity"), rows, model)
    assert {
        row.doc_id for row in scores_df.filter("held_out").collect()
    } == held_out_ids
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
