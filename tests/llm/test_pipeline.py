"""Test every corpus pipeline stage on injected bad rows, edge-case rows and empty input."""

from collections import Counter

import corpus_pipeline
from ictalwatch.session import materialize
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def test_each_stage_drops_only_expected_rows(spark):
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id + 10, 100),
            "north",
            "big" if doc_id % 8 else "a small one",
        )
        for doc_id in range(40)
    ]
    bad_rows = [
        (50, "12 345 !", "north", "big"),
        (51, generate_text(10, 100).replace(" ", "\n"), None, "big"),
        (52, generate_text(11, 100) + " and a tail", "north", None),
    ]
    docs = create_documents_df(spark, [*clean_rows, *bad_rows, *edge_case_rows()])
    identified, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, docs
    ).values()

    def get_doc_ids(rows):
        return sorted(
            row.doc_id for row in rows if row.doc_id is not None and row.doc_id < 100
        )

    assert get_doc_ids(identified) == [*range(40), 51, 52]
    assert get_doc_ids(exact_deduped) == [*range(40), 52]
    assert get_doc_ids(near_deduped) == [*range(40)]
    assert (
        set(mixed)
        <= set(near_deduped)
        <= set(exact_deduped)
        <= set(identified)
        <= set(docs.collect())
    )
    assert Counter(get_doc_ids(mixed))[8] == 3
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip for row in encoded)
    assert len({tuple(row.ids) for row in encoded if row.doc_id == 8}) == 3


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
