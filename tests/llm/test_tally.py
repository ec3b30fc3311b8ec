"""Test that every block receives exact corpus-wide counts at any relay depth and that block sizes are bounded."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ictalwatch.llm import batches, tally
from tests.llm.corpora import create_documents_df, sort_rows, generate_text


@pytest.mark.parametrize(
    "max_fan_out",
    [tally.MAX_FAN_OUT, 8, 4],
    ids=["no relay", "one level", "two levels"],
)
def test_corpus_counts_match_reference_counts(spark, max_fan_out):
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 40, n_kinds=500) + " the" * (doc_id % 3),
        )
        for doc_id in range(150)
    ]

    def count_words(block):
        return np.unique(batches.hash_words(block["text"])[0], return_counts=True)

    def look_up_totals(block, totals):
        hashes, offsets = batches.hash_words(block["text"])
        word_totals = totals[np.unique(hashes, return_inverse=True)[1]]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "totals": batches.list_array(word_totals, offsets),
            }
        )

    blocks = tally.partition_into_blocks(
        create_documents_df(spark, rows).select("doc_id", "text"), block_bytes=500
    )
    assert 16 < blocks.n_blocks < 64
    schema = "doc_id BIGINT, totals ARRAY<BIGINT>"
    result_df = tally.map_with_corpus_counts(
        blocks, count_words, look_up_totals, schema, max_fan_out=max_fan_out
    )
    counts = Counter(word for _, text in rows for word in text.split())
    assert sort_rows(result_df.collect()) == [
        (doc_id, [counts[word] for word in text.split()]) for doc_id, text in rows
    ]


def test_duplicate_rows_are_distributed_across_blocks(spark):
    docs_df = create_documents_df(spark, [(None, "eight by")] * 2000).select(
        "doc_id", "text"
    )
    sizes = [
        size
        for _, size in tally.partition_into_blocks(docs_df, block_bytes=4000)
        .rows.groupBy("block")
        .count()
        .collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 200
