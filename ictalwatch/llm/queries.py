"""Named queries that each apply one operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from ictalwatch.llm import (
    corpus,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    pieces,
    secrets,
    toxicity,
)
from ictalwatch.llm.documents import in_fold
from ictalwatch.llm.jaccard_join import JaccardSelfJoin
from ictalwatch.llm.shingle_sets import SimilarityConfig
from ictalwatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ictalwatch.operators.layout import repartition_small_scan

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return corpus.read(spark, data_dir, "documents").select("doc_id", "text", *columns)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.scan_secrets(
        repartition_small_scan(_read_documents(spark, data_dir), "doc_id")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document and check that each decodes to the original text."""
    vocabulary = corpus.piece_vocabulary()
    samples = pieces.sample_encodings(
        repartition_small_scan(_read_documents(spark, data_dir), "doc_id"), vocabulary
    )
    return pieces.with_round_trip_check(samples, vocabulary)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules, falling back to host reputation."""
    return classify_urls(corpus.read(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a seventh of the documents."""
    return language_model.score_texts(
        _read_documents(spark, data_dir), is_training=~in_fold(2, 7)
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace differences."""
    duplicates = exact_dedup.find_duplicates(_read_documents(spark, data_dir))
    return duplicates.selectExpr(
        "row.doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with at most three copies of each."""
    docs = _read_documents(spark, data_dir, "source")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, corpus.SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have at least 90% Jaccard similarity.

    ``n_links`` is the number of direct neighbors of each document.
    """
    join = JaccardSelfJoin(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, min_percent=90),
    )
    return join.components(count_links=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's primary language and language spans, holding out a quarter from training."""
    docs = repartition_small_scan(
        _read_documents(spark, data_dir, "lang"), "doc_id"
    ).withColumn("held_out", in_fold(2, 4))
    prediction = language_id.identify_language(
        "text", language_id.fit_profiles(docs.filter("NOT held_out"))
    )
    return docs.withColumn("found", prediction).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, holding out a fifth of the labels."""
    docs = repartition_small_scan(_read_documents(spark, data_dir), "doc_id")
    held_out = in_fold(0, 5)
    model = toxicity.train(
        docs, corpus.read(spark, data_dir, "labels").filter(~held_out)
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity.score_toxicity("text", model).alias("found"),
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "found.sentences",
    )
