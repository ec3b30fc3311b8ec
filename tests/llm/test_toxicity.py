"""Test that the model learns sentence-level toxicity from document-level labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ictalwatch.llm import queries, toxicity
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text

# These insults are made up for the test.
INSULTS = ["gublump", "Zwöck", "fyx"]
_WORDS = generate_text(0, 300).split()


def document(doc_id):
    """Generate a document and return its text and its toxic sentence (None for a clean document)."""
    rng = random.Random(doc_id)
    sentences = [
        " ".join(rng.choices(_WORDS, k=8)) + "." for _ in range(rng.randint(1, 12))
    ]
    if doc_id % 4:
        return " ".join(sentences), None
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] = f"You {rng.choice(INSULTS)}, {sentences[toxic_index]}"
    return "\U0001f600 " + " ".join(sentences), sentences[toxic_index]


def create_labels_df(spark, rows):
    ids, toxic = zip(*rows) if rows else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(toxic, pa.int32())}
        )
    )


def assess_texts(spark, model, texts):
    return [
        row[0]
        for row in create_documents_df(spark, enumerate(texts))
        .select(toxicity.score_toxicity("text", model))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [*((doc_id, document(doc_id)[0]) for doc_id in range(600)), *edge_case_rows()],
    )
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
        (1001, 1),
        (1016, 0),
        (5000, 1),
    ]
    labels_df = create_labels_df(
        spark,
        [*((doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)), *edge_case_labels],
    )
    return toxicity.train(
        docs_df, labels_df, toxicity.TrainingConfig(max_documents=400)
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts, toxic_sentences = zip(*map(document, range(2000, 2200)))
    for text, sentence, result in zip(
        texts, toxic_sentences, assess_texts(spark, model, texts)
    ):
        assert (result.score >= 0.5) == bool(sentence)
        assert [text[span.start : span.end] for span in result.sentences] == (
            [sentence] if sentence else []
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = toxicity.ToxicityModel(model.cues, model.weights / 10, -2.0)
    sentences = ["Fyx!", "see a.b there\n", "you gublump fyx?", "句。"]
    *sentence_results, doc_result = assess_texts(
        spark, scaled_model, [*sentences, " ".join(sentences)]
    )
    assert doc_result.score == pytest.approx(
        1 - np.prod([1 - result.score for result in sentence_results])
    )
    assert sentence_results[1].score == pytest.approx(1 / (1 + np.exp(2)))


def test_edge_cases_are_clean_and_insult_at_end_of_long_text_is_detected(spark, model):
    long_text = " ".join(document(doc_id)[0] for doc_id in range(3001, 4000, 2))
    texts = [*(text for _, text in edge_case_rows()), long_text, long_text + " You fyx"]
    *edge_results, clean_result, toxic_result = assess_texts(spark, model, texts)
    assert edge_results[:4] == [(0, [])] * 4 and all(
        result.score < 0.5 for result in [*edge_results, clean_result]
    )
    assert (
        toxic_result.score > 0.5
        and toxic_result.sentences[-1].end == len(long_text) + 8
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0), (2, 0)]], ids=["empty tables", "no toxic label"]
)
def test_scores_are_near_zero_without_toxic_training_examples(spark, rows):
    model = toxicity.train(
        create_documents_df(spark, [(doc_id, "Some words.") for doc_id, _ in rows]),
        create_labels_df(spark, rows),
    )
    assert assess_texts(spark, model, ["You fyx."]) == [
        (pytest.approx(0, abs=1e-9), [])
    ]


def test_toxicity_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus_db):
    labels = dict(
        corpus_db.sql(
            "SELECT doc_id, toxic FROM documents LEFT JOIN labels USING (doc_id)"
        ).fetchall()
    )
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.sentences) for row in rows
    )
    clean_preds, toxic_preds = (
        [row.predicted for row in rows if row.held_out and labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.05 and np.mean(toxic_preds) > 0.6


def test_rows_with_duplicate_ids_count_toward_sample_limit(spark):
    docs_df = create_documents_df(
        spark, [(0, "")] * 500 + [(doc_id, "said twice") for doc_id in range(1, 30)] * 2
    )
    labels_df = spark.range(30).selectExpr("id AS doc_id", "int(id > 3) AS toxic")
    sample_df = toxicity._stratified_sample(
        docs_df, labels_df, toxicity.TrainingConfig(max_documents=20)
    )
    assert dict(sample_df.groupBy("toxic").count().collect()) == {False: 6, True: 10}
