"""Score texts for toxicity and locate toxic sentences, training on document-level labels only.

This is multiple-instance learning with a noisy-or: each sentence has its own probability of being toxic, and a
document is toxic if any sentence is. The model must therefore attribute a toxic label to some sentence, and can only
do so through words that clean documents lack. A sentence's probability is a logistic function of the weights of its
features (``cues``): its words, and word prefixes that approximate stems.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from ictalwatch.llm import batches
from ictalwatch.llm.documents import sanitize_text
from ictalwatch.session import materialize

_STEM_LENGTHS = (3, 5, 7)
# A sentence ends at a line feed, a full-width terminator, or an ASCII terminator not followed by a letter.
_UNCONDITIONAL_TERMINATORS = [ord(char) for char in "\n。！？"]
_ASCII_TERMINATORS = [ord(char) for char in ".!?"]
_RESULT_SCHEMA = "STRUCT<score: DOUBLE, sentences: ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters."""

    # Limits on the labelled sample, each split evenly between the two classes.
    max_documents: int = 20_000
    max_characters: int = 80_000_000
    # A candidate feature must be more frequent in toxic documents by at least this ratio and z-score.
    min_ratio: float = 2.0
    min_z: float = 2.0
    max_cues: int = 50_000
    # The penalty on a weight w is sparsity * log(1 + w) nats, which drops weak features but barely shrinks strong ones.
    sparsity: float = 0.5
    n_steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their non-negative weights, and the bias (the logit of a sentence with no features)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Sampling, feature selection and feature extraction run in Spark; only feature positions are collected for fitting.
    Null labels and null ids are ignored, and a document with conflicting labels is treated as toxic. If there are no
    toxic sentences to train on, every text scores near 0.
    """
    sample = materialize(_stratified_sample(docs, labels, config))
    features = _select_features(sample, config)
    bag = batches.map_texts(
        partial(_build_feature_bags, features),
        "text",
        "STRUCT<n: BIGINT, sentence: ARRAY<INT>, cue: ARRAY<INT>>",
    )
    bags = sample.select("doc_id", "toxic", "weight", bag.alias("bag")).select(
        "doc_id", "toxic", "weight", "bag.*"
    )
    weights, bias = _fit(bags.toArrow().sort_by("doc_id"), len(features), config)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    text: Column | str, model: ToxicityModel, min_sentence_score: float = 0.5
) -> Column:
    """Return a struct with the text's toxicity probability (``score``) and its flagged ``sentences``.

    Each flagged sentence has a ``start`` and exclusive ``end`` in code points, and its own ``score`` of at least
    ``min_sentence_score``. If only the text as a whole reaches that threshold, its highest-scoring sentences are
    reported. A text that is null or contains no letters has no sentences and scores 0.
    """
    return batches.map_texts(
        partial(_score_batch, model, min_sentence_score), text, _RESULT_SCHEMA
    )


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Randomly sample documents per label, adding a ``weight`` that restores the original class proportions.

    Rows that share an id are sampled together, and each one counts towards the limits.
    """

    def within_limits(n_rows: Column, length: Column) -> Column:
        return (n_rows <= config.max_documents // 2) & (
            length <= config.max_characters // 2
        )

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sizes = texts.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.sum(F.length("text") + 1).alias("length")
    )
    labelled = materialize(sizes.join(doc_labels, "doc_id"))

    sort_keys = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    eligible = labelled.where(within_limits(col("n_rows"), col("length")))
    clean, toxic = (
        eligible.where(cond).orderBy(sort_keys).limit(config.max_documents // 2)
        for cond in ("NOT toxic", "toxic")
    )
    by_label = Window.partitionBy("toxic")
    sampled = (
        clean.union(toxic)
        .withColumn(
            "fits",
            within_limits(
                *(
                    F.sum(size).over(by_label.orderBy(sort_keys))
                    for size in ("n_rows", "length")
                )
            ),
        )
        .where("fits")
        .join(labelled.groupBy("toxic").count(), "toxic")
        .select(
            "doc_id",
            "toxic",
            (col("count") / count("*").over(by_label)).alias("weight"),
        )
    )
    # Safe to broadcast: at most max_documents narrow rows.
    return texts.join(broadcast(sampled), "doc_id")


def _select_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    def count_doc_frequencies(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches):
            sentences = _Sentences.of(batch["text"])
            feature_idx, features = pd.factorize(sentences.cues)
            text_idx = batches.offsets_to_indices(sentences.bounds)[0][
                sentences.cue_sentences
            ]
            feature_idx, text_idx = np.divmod(
                pd.unique(feature_idx * len(batch) + text_idx), len(batch)
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            n_toxic = np.bincount(feature_idx[is_toxic], minlength=len(features))
            yield pa.record_batch(
                {
                    "cue": features,
                    "in_all": np.bincount(feature_idx),
                    "in_toxic": n_toxic,
                }
            )

    toxic_rate = lit(sample.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0)
    n_docs = F.sum("in_all")
    n_toxic = F.sum("in_toxic")
    meets_ratio = (
        n_toxic * (1 - toxic_rate) >= config.min_ratio * (n_docs - n_toxic) * toxic_rate
    )
    z = when(
        meets_ratio,
        try_divide(
            n_toxic - n_docs * toxic_rate, sqrt(n_docs * toxic_rate * (1 - toxic_rate))
        ),
    )
    counts = sample.select("text", "toxic").mapInArrow(
        count_doc_frequencies, "cue BIGINT, in_all BIGINT, in_toxic BIGINT"
    )
    candidates = counts.groupBy("cue").agg(z.alias("z")).where(col("z") >= config.min_z)
    return (
        candidates.orderBy(desc("z"), "cue")
        .limit(config.max_cues)
        .toArrow()["cue"]
        .to_numpy()
    )


class _Sentences(NamedTuple):
    """Sentence spans for a batch of texts, relative to each text, plus each feature hash and its sentence index."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cues: np.ndarray
    cue_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        code_points, is_letter, text_offsets, word_starts, word_ends = (
            batches.find_letter_runs(texts)
        )
        is_terminator = np.isin(code_points, _UNCONDITIONAL_TERMINATORS) | np.isin(
            code_points, _ASCII_TERMINATORS
        ) & ~np.roll(is_letter, -1)
        terminators = np.flatnonzero(is_terminator)
        next_end = terminators[np.searchsorted(terminators, word_ends)]
        is_first_word = np.diff(next_end, prepend=-1) > 0
        starts = word_starts[is_first_word]
        ends = next_end[is_first_word] + (
            code_points[next_end[is_first_word]] != ord("\n")
        )
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))

        # A feature's hash is the sum of the hashes of its (position in word, letter) pairs.
        lengths = word_ends - word_starts
        letter_offsets = batches.lengths_to_offsets(lengths)
        letter_hashes = batches.splitmix64(
            batches.offsets_to_indices(letter_offsets)[1] << 21 | code_points[is_letter]
        )
        prefix_sums = np.cumulative_sum(letter_hashes, include_initial=True).view(
            np.int64
        )
        first = letter_offsets[:-1]
        word_sentences = np.cumsum(is_first_word) - 1
        features = [~(prefix_sums[first + lengths] - prefix_sums[first])]
        feature_sentences = [word_sentences]
        for n_letters in _STEM_LENGTHS:
            long_enough = np.flatnonzero(lengths >= n_letters)
            features.append(
                prefix_sums[first[long_enough] + n_letters]
                - prefix_sums[first[long_enough]]
            )
            feature_sentences.append(word_sentences[long_enough])
        return cls(
            offsets,
            starts - text_starts,
            ends - text_starts,
            np.concatenate(features),
            np.concatenate(feature_sentences),
        )

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of ``cues``, sorted by sentence."""
        feature_idx = pd.Index(cues).get_indexer(self.cues)
        matches = np.flatnonzero(feature_idx >= 0)
        matches = matches[np.argsort(self.cue_sentences[matches], kind="stable")]
        return self.cue_sentences[matches], feature_idx[matches]


def _build_feature_bags(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    sentences = _Sentences.of(texts)
    sentence_idx, feature_idx = sentences.find(cues)
    offsets = np.searchsorted(sentence_idx, sentences.bounds)
    idx_in_text = batches.offsets_to_indices(sentences.bounds)[1][sentence_idx]
    return batches.struct_array(
        n=np.diff(sentences.bounds),
        sentence=batches.list_array(idx_in_text.astype(np.int32), offsets),
        cue=batches.list_array(feature_idx.astype(np.int32), offsets),
    )


def _hazard(logit: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for sentence probability ``p``. Under a noisy-or, these sum to the document's hazard."""
    return np.logaddexp(0, logit)


def _probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _fit(
    bags: pa.Table, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise document log loss plus the sparsity penalty, using projected Adam with learning rate decay."""
    n_sentences = bags["n"].to_numpy()
    is_toxic = bags["toxic"].to_numpy()
    sample_weight = bags["weight"].to_numpy()
    sample_weight = (
        sample_weight / sample_weight.min(initial=np.inf) * (n_sentences > 0)
    )
    positions = bags["sentence"].combine_chunks()
    feature_idx = bags["cue"].combine_chunks().flatten().to_numpy()
    # Only sentences with features are stored individually. Featureless sentences all have the same logit.
    keys = (
        positions.value_parent_indices().to_numpy().astype(np.int64) << 32
        | positions.flatten().to_numpy()
    )
    keys, sentence_idx = np.unique(keys, return_inverse=True)
    doc_idx = keys >> 32
    n_featureless = n_sentences - np.bincount(doc_idx, minlength=len(bags))

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazard = _hazard(bias + np.bincount(sentence_idx, weights[feature_idx]))
        doc_hazard = np.bincount(doc_idx, hazard, len(bags)) + n_featureless * _hazard(
            bias
        )
        grad_doc_hazard = sample_weight * np.where(
            is_toxic, -1 / np.expm1(doc_hazard.clip(1e-12, 50)), 1
        )
        grad_logit = grad_doc_hazard[doc_idx] * _probability(hazard)
        grad_bias = grad_logit.sum() + grad_doc_hazard @ n_featureless * _probability(
            _hazard(bias)
        )
        return np.append(
            np.bincount(feature_idx, grad_logit[sentence_idx], n_features)
            + config.sparsity / (1 + weights),
            grad_bias,
        )

    params = np.append(np.zeros(n_features), -8.0)
    avg_grad, avg_sq_grad = np.zeros((2, n_features + 1))
    for step in range(1, config.n_steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
        params -= (
            0.3
            * (1 - step / config.n_steps)
            * avg_grad
            / (np.sqrt(avg_sq_grad * (1 - 0.9**step)) + 1e-3)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1]) if sample_weight @ is_toxic else -40.0


def _score_batch(model: ToxicityModel, min_score: float, texts: pa.Array) -> pa.Array:
    sentences = _Sentences.of(texts)
    sentence_idx, feature_idx = sentences.find(model.cues)
    hazard = _hazard(
        model.bias
        + np.bincount(sentence_idx, model.weights[feature_idx], len(sentences.starts))
    )
    text_idx = batches.offsets_to_indices(sentences.bounds)[0]
    scores = _probability(hazard)
    text_scores = _probability(np.bincount(text_idx, hazard, len(texts)).astype(float))

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_idx, scores)
    thresholds = np.where(
        text_scores >= min_score, np.minimum(max_scores, min_score), min_score
    )
    flagged = np.flatnonzero(scores >= thresholds[text_idx])
    start, end = (
        offsets[flagged].astype(np.int32)
        for offsets in (sentences.starts, sentences.ends)
    )
    spans = batches.struct_array(start=start, end=end, score=scores[flagged])
    return batches.struct_array(
        score=text_scores,
        sentences=batches.list_array(spans, np.searchsorted(flagged, sentences.bounds)),
    )
