"""Test language profile fitting, Viterbi span decoding and exclusion of languages by script."""

import base64
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ictalwatch.llm import language_id, queries, viterbi
from ictalwatch.llm.batches import lengths_to_offsets
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)

# Synthetic languages. The first two share half of their letters.
ALPHABETS = {"north": "aeinorst", "south": "aeioulmk", "east": "аеиорстн"}
LENGTHS = st.lists(st.integers(0, 300), min_size=1, max_size=5).filter(any)


def text_in(language, n_words, seed=0):
    return generate_text(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (0, text_in(lang, 200, seed), lang)
        for lang in ALPHABETS
        for seed in range(1, 9 + (lang == "north"))
    ]
    return language_id.fit_profiles(
        create_documents_df(
            spark, [*rows, (1, "unlabelled"), (2, "12", "digits"), (3, None, "x")]
        )
    )


def identify_languages(spark, profiles, texts):
    docs = create_documents_df(spark, enumerate(texts))
    return [
        row[0]
        for row in docs.select(
            language_id.identify_language("text", profiles)
        ).collect()
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(LENGTHS, st.sampled_from([0, 3, 12, 5000]), st.randoms())
def test_decoded_spans_match_reference_viterbi_score(lengths, penalty, rng):
    offsets = lengths_to_offsets(lengths)
    scores = np.random.default_rng(rng.getrandbits(32)).integers(
        -6, 1, (3, offsets[-1]), np.int32
    )
    span_starts, labels = viterbi.decode_spans(scores, offsets, penalty)
    decoded_labels = np.repeat(labels, np.diff(span_starts, append=offsets[-1]))
    for emissions, path in zip(
        np.split(scores.T, offsets[1:-1]), np.split(decoded_labels, offsets[1:-1])
    ):
        best_scores = np.zeros(3)
        for emission in emissions:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emission
            )
        assert (
            emissions[np.arange(len(emissions)), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_splits_mixed_text_at_language_boundaries(spark, profiles):
    parts = [
        f"\U0001f600 {text_in('north', 60)} strst. ",
        f"Mulk {text_in('south', 20)} ",
        text_in("east", 1),
    ]
    (prediction,) = identify_languages(spark, profiles, ["".join(parts)])
    offsets = lengths_to_offsets([len(part) for part in parts])
    assert prediction.spans == list(
        zip(offsets, offsets[1:], ["north", "south", "east"])
    )
    assert prediction.lang == "north" and 0.6 < prediction.score < 0.85


def test_single_loanword_does_not_start_new_span(spark, profiles):
    text = f"{text_in('north', 20)} mulkulmuk {text_in('north', 20)}"
    assert identify_languages(spark, profiles, [text]) == [
        ("north", pytest.approx(1), [(0, len(text), "north")])
    ]


def test_unknown_language_produces_undetermined_span(spark, profiles):
    # Synthetic test data: random bytes, base64-encoded like an attachment.
    attachment = base64.b64encode(random.Random(0).randbytes(600)).decode()
    body = text_in("south", 300)
    unknown_text = generate_text(0, 50, "bcdfgpwy")
    attachment_pred, unknown_pred, combined_pred = identify_languages(
        spark, profiles, [attachment, unknown_text, f"{body} {attachment}"]
    )
    assert (
        attachment_pred.lang in ALPHABETS
        and attachment_pred.score == unknown_pred.score == 0
    )
    assert attachment_pred.spans == [(0, len(attachment), "und")]
    assert combined_pred.lang == "south" and [
        span.lang for span in combined_pred.spans
    ] == ["south", "und"]
    assert combined_pred.spans[1].start == pytest.approx(len(body), abs=10)


def test_edge_case_rows_have_valid_predictions(spark, profiles):
    assert sorted(profiles.languages) == sorted(ALPHABETS)
    texts = [text for _, text in edge_case_rows()]
    for text, prediction in zip(texts, identify_languages(spark, profiles, texts)):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ALPHABETS and 0 <= prediction.score <= 1
            assert [span.start for span in prediction.spans] + [len(text)] == [0] + [
                span.end for span in prediction.spans
            ]
        else:
            assert prediction == ("und", 0, [])


def test_filter_drops_texts_without_known_language(spark, profiles):
    docs = create_documents_df(
        spark,
        enumerate(
            [text_in("north", 9), text_in("east", 9), None, "1 2", "漢字だけの文"]
        ),
    )
    identified_df = language_id.filter_identified(docs, profiles)
    assert sort_rows(identified_df.collect()) == sort_rows(
        docs.filter("doc_id < 2").collect()
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = language_id.fit_profiles(create_documents_df(spark, []))
    assert identify_languages(spark, empty_profiles, ["words"]) == [("und", 0, [])]
    assert identify_languages(spark, empty_profiles, []) == []


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus_db):
    true_labels = dict(corpus_db.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
