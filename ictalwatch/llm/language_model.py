"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each context seen in training is a state and each n-gram is an arc. A failure arc backs off from a state to the context
that is one word shorter. The model is not pruned, so it grows with the corpus and is never fully materialized: each
block of documents fetches only the counts for its reachable states and arcs, and traverses that subgraph.

A word seen ``c`` times among ``N`` tokens with vocabulary size ``V`` has probability ``(c + 1) / (N + V + 1)``. Given
a context ``h``, its probability is ``(c(h, word) + s * P(word | shorter h)) / (c(h) + s)``. This is Witten-Bell
smoothing, with the number ``s`` of distinct words following ``h`` estimated by Heaps' law, ``novelty * sqrt(c(h))``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ictalwatch.llm import batches, tally
from ictalwatch.llm.documents import sanitize_text

_SCORE_SCHEMA = "doc_id BIGINT, is_training BOOLEAN, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
# Hash of the end-of-text token, which also serves as the initial context of the next text.
_END_TOKEN = np.uint64(0)
# State ids match n-gram ids: the empty context comes first, followed by the n-grams in hash order.
_ROOT, _START = 0, 1
_LANE_TOKENS = 256


@dataclass(frozen=True)
class _Model:
    order: int
    novelty: float
    n_tokens: int
    n_kinds: int


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    novelty: float = 50.0,
    block_bytes: int = tally.BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Each text is tokenized into words (with A-Z lowercased) plus an end token, identified by 64-bit hashes. Returns
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probabilities
    ``unigram_score`` and ``score``, and the corpus-wide ``train_tokens``. To train on one corpus and score another,
    pass their union.

    Null text is treated as empty and has only an end token. A null condition is treated as false. Duplicate rows are
    counted in training and scored once per occurrence. With no training rows, all scores are 0. Other columns are
    ignored.
    """
    if order < 1 or novelty <= 0:
        raise ValueError("order and novelty must be positive")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("is_training"),
        sanitize_text().alias("text"),
    )
    token_counts = (
        texts.where("is_training")
        .select("text")
        .mapInArrow(_count_tokens, "token BIGINT, n BIGINT")
    )
    n_tokens, vocab_size = (
        token_counts.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .agg(F.sum("n"), count("*"))
        .first()
    )
    model = _Model(order, novelty, n_tokens or 0, vocab_size)
    scores = tally.map_with_corpus_counts(
        tally.partition_into_blocks(texts, block_bytes),
        partial(_count_ngrams, order),
        partial(_score_block, model),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("train_tokens", lit(model.n_tokens).cast("bigint"))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = batches.hash_words(texts)
    return np.insert(word_hashes, offsets[1:], _END_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        tokens, counts = np.unique(_tokenize(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})


def _extract_ngrams(
    texts: pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes, ``ngram_ids``, and the token offsets of each text.

    ``ngram_ids[n, i]`` is the 1-based id of the n-gram formed by token ``i`` and a context of ``n`` tokens, or 0 if
    that context would extend past the start of the text.
    """
    tokens, offsets = _tokenize(texts)
    hashes = [tokens]
    while len(hashes) < order:
        hashes.append(batches.splitmix64(np.roll(hashes[-1], 1)) + tokens)
    is_valid = np.arange(order)[:, None] <= batches.offsets_to_indices(offsets)[1] + 1
    unique_hashes, inverse = np.unique(np.stack(hashes)[is_valid], return_inverse=True)
    ngram_ids = np.zeros(is_valid.shape, np.int32)
    ngram_ids[is_valid] = inverse + 1
    return unique_hashes, ngram_ids, offsets


def _count_ngrams(order: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, ngram_ids, offsets = _extract_ngrams(block["text"], order)
    is_training = np.repeat(block["is_training"].to_numpy(), np.diff(offsets))
    return (
        unique_hashes,
        np.bincount(
            ngram_ids[:, is_training].ravel(), minlength=len(unique_hashes) + 1
        )[1:],
    )


def _score_block(model: _Model, block: pa.Table, totals: np.ndarray) -> pa.Table:
    ngram_ids, offsets = _extract_ngrams(block["text"], model.order)[1:]
    counts = np.insert(totals, _ROOT, model.n_tokens)
    automaton = _Automaton(model, ngram_ids, counts)
    tokens, starts = ngram_ids[0], offsets[:-1]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "is_training": block["is_training"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(counts[tokens] > 0, starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(automaton.word_weight[tokens], starts),
            "score": np.add.reduceat(automaton.traverse(tokens), starts),
        }
    )


class _Automaton:
    """Backoff automaton limited to the states and arcs reachable from one block. Weights are log10 probabilities."""

    def __init__(
        self, model: _Model, ngram_ids: np.ndarray, counts: np.ndarray
    ) -> None:
        context, word, backoff, target = np.zeros((4, len(counts)), np.int32)
        pseudocounts = model.novelty * np.sqrt(np.maximum(counts, 1))
        probability = (counts + 1) / (model.n_tokens + model.n_kinds + 1)
        for n, row in enumerate(ngram_ids):
            pos = np.flatnonzero(row)
            ngrams = row[pos]
            word[ngrams] = ngram_ids[0, pos]
            if n:
                context[ngrams], backoff[ngrams] = prefixes, suffixes = (
                    ngram_ids[n - 1, pos - 1],
                    ngram_ids[n - 1, pos],
                )
                smoothed = (
                    counts[ngrams] + pseudocounts[prefixes] * probability[suffixes]
                )
                probability[ngrams] = smoothed / (
                    counts[prefixes] + pseudocounts[prefixes]
                )
            target[ngrams] = ngrams if n + 1 < model.order else backoff[ngrams]
        if model.order > 1:
            target[word == _START] = _START
        # The root also has arcs for unseen words, so backoff always terminates there.
        arcs = 1 + np.flatnonzero((counts[1:] > 0) | (context[1:] == _ROOT))

        self.memory = model.order - 1
        self.word_weight = np.log10(probability)
        self.arcs = pd.Index(self._arc_keys(context[arcs], word[arcs]))
        self.arc_target, self.arc_weight = target[arcs], self.word_weight[arcs]
        self.failure_target = backoff
        self.failure_weight = np.log10(pseudocounts / (counts + pseudocounts))

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal.

        The tokens are split into lanes for vectorization. A state depends only on the last ``memory`` tokens, so each
        lane starts that many tokens early to reach its first token in the correct state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT, np.int32)
        weights = [
            self._advance(states, tokens.take(lane_starts + step, mode="wrap"))
            for step in range(-self.memory, min(_LANE_TOKENS, len(tokens)))
        ]
        return np.stack(weights[self.memory :], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            arcs = self.arcs.get_indexer(self._arc_keys(current, tokens[pending]))
            needs_backoff = arcs < 0
            weights[pending] += np.where(
                needs_backoff, self.failure_weight[current], self.arc_weight[arcs]
            )
            states[pending] = np.where(
                needs_backoff, self.failure_target[current], self.arc_target[arcs]
            )
            pending = pending[needs_backoff]
        return weights

    @staticmethod
    def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return batches.splitmix64(states.astype(np.int64) << 32 | tokens)
