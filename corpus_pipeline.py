"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last pass
input rows through unmodified, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.llm import corpus, exact_dedup, language_id, mixing, pieces
from ictalwatch.llm.jaccard_join import JaccardSelfJoin
from ictalwatch.operators.layout import repartition_small_scan
from ictalwatch.session import build_session, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents whose language can't be identified.

    This drops null text, text without letters and random letters. A null ``lang`` alone does not drop a row.
    """
    corpus.configure_for_texts(spark)
    docs = repartition_small_scan(docs, "doc_id")
    return language_id.filter_identified(docs, language_id.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id. Null text counts as empty."""
    corpus.configure_for_texts(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Documents without words never match and are always kept.
    """
    corpus.configure_for_texts(spark)
    return JaccardSelfJoin(docs).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the source weights while preserving the total word count.

    Null is treated as a separate source.
    """
    corpus.configure_for_texts(spark)
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, corpus.SOURCE_WEIGHTS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as piece ids, sampling a different segmentation for each repeat of a document.

    ``round_trip`` indicates whether the ids decode back to the text, treating null as empty.
    """
    corpus.configure_for_texts(spark)
    vocabulary = corpus.piece_vocabulary()
    return pieces.with_round_trip_check(
        pieces.sample_encoding_per_row(docs, vocabulary), vocabulary
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing intermediate results to the shared directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
