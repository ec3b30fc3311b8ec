"""Build a segmentation lattice for a batch of texts and sample from it without replacement.

A segmentation's probability is proportional to the product of its pieces' probabilities, each to the power ``alpha``.
Adding Gumbel noise to each log-probability and taking the top k is equivalent to sampling without replacement. An A*
search finds those k without enumerating the rest (Maddison et al., 2014; Kool et al., 2019). Each search node is a set
of paths with a common prefix, prioritized by its maximum perturbed score, which can be sampled directly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ictalwatch.llm import batches
from ictalwatch.llm.vocabulary import Vocabulary

# Terminal state of every word. Used as an index, it selects the last element of a per-state array.
_FINAL_STATE = -1


class Sample(NamedTuple):
    """A segmentation with the natural logs of its probability and its inclusion probability among the k samples."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _SampledPath(NamedTuple):
    """The arcs of a random path through a text, with each word's start offset and the final end offset."""

    arcs: np.ndarray
    word_bounds: np.ndarray


class _Suffixes(NamedTuple):
    """Distinct word suffixes, shortest first. Each is ``first_byte`` followed by the suffix at index ``rest``."""

    first_byte: np.ndarray
    rest: np.ndarray
    length_bounds: np.ndarray
    whole_words: np.ndarray


class _Arcs(NamedTuple):
    """A set of arcs with distinct source states."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


class SegmentationSampler:
    """Segmentation sampler for one vocabulary. Create one per task and reuse it across batches of texts."""

    def __init__(self, vocabulary: Vocabulary, alpha: float) -> None:
        self._vocabulary = vocabulary
        self._weights = alpha * vocabulary.log_probs
        self._trie = pd.Index(vocabulary.trie_edges)
        self._piece_at = np.insert(vocabulary.trie_ids, 0, -1)
        parents, last_bytes = np.divmod(vocabulary.trie_edges, 256)
        self._is_within_a_piece = np.zeros(1 << 16, bool)
        self._is_within_a_piece[
            (last_bytes[parents - 1] << 8 | last_bytes)[parents > 0]
        ] = True

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, n_samples: np.ndarray
    ) -> Iterator[list[Sample]]:
        """Yield ``n_samples`` distinct samples per text, or all if fewer exist. Deterministic given text and seed."""
        words, word_offsets = self._words(texts)
        lattice = self._lattice(words.dictionary)
        start_states = lattice.word_entries[words.indices.to_numpy()]
        text_idx, word_idx = batches.offsets_to_indices(word_offsets)
        paths = []
        for sample_idx in range(n_samples.max(initial=0)):
            word_seeds = batches.splitmix64(
                batches.splitmix64(batches.splitmix64(seeds) + sample_idx)[text_idx]
                + word_idx.astype(np.uint64)
            )
            paths.append(
                lattice.dive(
                    np.where(
                        n_samples[text_idx] > sample_idx, start_states, _FINAL_STATE
                    ),
                    word_seeds,
                )
            )

        for (start, end), seed, k in zip(
            pairwise(word_offsets), seeds.view(np.uint64), n_samples
        ):
            text_paths = [
                _SampledPath(arcs[: offsets[end]], offsets[start : end + 1])
                for arcs, offsets in paths[:k]
            ]
            yield _search_top_k_paths(lattice, text_paths, np.random.default_rng(seed))

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at byte boundaries no piece can span. The parts, mostly words, are segmented independently."""
        data, offsets = batches.to_utf8_buffer(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._is_within_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return words.dictionary_encode(), np.searchsorted(splits, offsets)

    def _lattice(self, words: pa.Array) -> _Lattice:
        """Build the lattice by matching all suffixes against the trie, using byte fallback where no piece matches."""
        suffixes = _build_suffixes(words)
        source = cursor = np.arange(len(suffixes.rest))
        node = np.zeros_like(cursor)
        has_arc = np.zeros(len(cursor), bool)
        arcs = []
        while len(cursor):
            node = self._trie.get_indexer(node * 256 + suffixes.first_byte[cursor]) + 1
            cursor = suffixes.rest[cursor]
            piece = self._piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            arcs.append(_Arcs(source[matched], cursor[matched], piece[matched]))
            has_arc[arcs[-1].source] = True
            active = np.flatnonzero((node > 0) & (cursor != _FINAL_STATE))
            source = source[active]
            cursor = cursor[active]
            node = node[active]
        unmatched = np.flatnonzero(~has_arc)
        arcs.append(
            _Arcs(
                unmatched,
                suffixes.rest[unmatched],
                self._vocabulary.byte_ids[suffixes.first_byte[unmatched]],
            )
        )
        return _Lattice(suffixes, arcs[::-1], self._weights)


def _build_suffixes(words: pa.Array) -> _Suffixes:
    """Deduplicate word suffixes by sorting the reversed words and comparing each with its predecessor."""
    reversed_words = pc.binary_reverse(words)
    order = pc.array_sort_indices(reversed_words).to_numpy()
    data, offsets = batches.to_utf8_buffer(reversed_words.take(order))
    word_idx, pos = batches.offsets_to_indices(offsets)
    prev_word_pos = offsets[word_idx - 1] + pos
    is_mismatch = (prev_word_pos >= offsets[word_idx]) | (
        data != data.take(prev_word_pos, mode="clip")
    )
    length_order = np.argsort(
        pos.astype(np.min_scalar_type(pos.max(initial=0))), kind="stable"
    )
    # After a word's first mismatch, all of its longer suffixes are also new.
    is_new = (np.maximum.accumulate(word_idx * is_mismatch) == word_idx)[length_order]
    unique_idx = length_order[is_new]

    suffix_ids = np.empty_like(pos)
    whole_word_ids = np.empty(len(words), np.int64)
    suffix_ids[length_order] = np.cumsum(is_new) - 1
    whole_word_ids[order] = suffix_ids[offsets[1:] - 1]
    tail_ids = np.where(pos[unique_idx] > 0, suffix_ids[unique_idx - 1], _FINAL_STATE)
    return _Suffixes(
        data[unique_idx],
        tail_ids,
        batches.lengths_to_offsets(np.bincount(pos[unique_idx])),
        whole_word_ids,
    )


class _Lattice:
    """Segmentation lattice with one state per distinct word suffix and one arc per piece that prefixes it.

    Segmenting a suffix is independent of the preceding bytes, so words with a common suffix share states.

    States are ordered by suffix length and arcs by source state. ``log_prob`` is the log-probability of taking an arc
    from its source state, and ``log_others`` is the log-probability of taking any other arc.
    """

    def __init__(
        self, suffixes: _Suffixes, arc_sets: Sequence[_Arcs], piece_weights: np.ndarray
    ) -> None:
        n_arcs = np.bincount(np.concatenate([arcs.source for arcs in arc_sets]))
        self.word_entries = suffixes.whole_words
        self.arc_bounds = batches.lengths_to_offsets(n_arcs)
        self.source = np.repeat(np.arange(len(n_arcs)), n_arcs)
        self.target, self.piece = np.empty_like(self.source), np.empty_like(
            self.source, np.int32
        )
        next_slot = self.arc_bounds[:-1].copy()
        for source, target, piece in arc_sets:
            arc = next_slot[source]
            self.target[arc], self.piece[arc], next_slot[source] = (
                target,
                piece,
                arc + 1,
            )

        arc_scores = piece_weights.take(self.piece)
        backward_scores = np.zeros(len(n_arcs) + 1)
        for start, end in pairwise(suffixes.length_bounds):
            arcs = slice(self.arc_bounds[start], self.arc_bounds[end])
            arc_scores[arcs] += backward_scores[self.target[arcs]]
            backward_scores[start:end] = np.logaddexp.reduceat(
                arc_scores[arcs], self.arc_bounds[start:end] - arcs.start
            )
        self.log_prob = arc_scores - backward_scores[self.source]
        self.prob = np.exp(self.log_prob)
        with np.errstate(divide="ignore"):
            self.log_others = np.log(-np.expm1(self.log_prob))
        # Each state's last arc absorbs any rounding error, so sampling always selects an arc.
        self.prob[self.arc_bounds[1:] - 1] = 1.0

    def dive(self, start_states: np.ndarray, seeds: np.ndarray) -> _SampledPath:
        """Sample a path from each start state to the end of its word, vectorized across words."""
        n_arcs = np.zeros(len(start_states), np.int64)
        word_idx = np.flatnonzero(start_states != _FINAL_STATE)
        state = start_states[word_idx]
        steps = []
        while len(word_idx):
            draws = (
                batches.splitmix64(seeds[word_idx] + len(steps)) >> np.uint64(11)
            ).view(np.int64) * 2.0**-53
            arc = self.arc_bounds[state]
            draws -= self.prob[arc]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                arc[pending] += 1
                draws[pending] -= self.prob[arc[pending]]
                pending = pending[draws[pending] >= 0]
            steps.append((word_idx, arc))
            n_arcs[word_idx] = len(steps)
            state = self.target[arc]
            active = np.flatnonzero(state != _FINAL_STATE)
            word_idx, state = word_idx[active], state[active]

        word_offsets = batches.lengths_to_offsets(n_arcs)
        arcs = np.empty(word_offsets[-1], np.int64)
        for step, (word_idx, arc) in enumerate(steps):
            arcs[word_offsets[word_idx] + step] = arc
        return _SampledPath(arcs, word_offsets)

    def arcs_from(self, state: int, excluded: Sequence[int] = ()) -> list[int]:
        """Return the outgoing arcs of ``state`` that are not in ``excluded``."""
        return [
            arc
            for arc in range(self.arc_bounds[state], self.arc_bounds[state + 1])
            if arc not in excluded
        ]


def _search_top_k_paths(
    lattice: _Lattice, sampled_paths: Sequence[_SampledPath], rng: np.random.Generator
) -> list[Sample]:
    """Return a text's top k paths by descending perturbed score, where k is ``len(sampled_paths)``.

    Each heap node represents the paths that start with ``prefix`` and whose next arc is not in ``excluded``. The
    node's best path is sampled in proportion to its probability. The remaining paths are partitioned into child nodes
    by where they diverge from it. Each child gets a Gumbel score for its total probability, truncated at the parent's.
    """
    tie_breaker = count()
    heap = [(-rng.gumbel(), next(tie_breaker), np.empty(0, np.int64), ())]
    results = []
    while heap and len(results) < len(sampled_paths):
        cost, _, prefix, excluded = heapq.heappop(heap)
        path = _complete_path(
            lattice, prefix, excluded, sampled_paths[len(results)], rng
        )
        prefix_log_probs = np.zeros(len(path) + 1)
        np.add.accumulate(lattice.log_prob[path], out=prefix_log_probs[1:])
        results.append((lattice.piece[path], prefix_log_probs[-1]))

        depth = len(prefix)
        branch_log_probs = prefix_log_probs[depth:-1] + lattice.log_others[path[depth:]]
        if excluded:
            remaining_arcs = lattice.arcs_from(
                lattice.source[path[depth]], (*excluded, path.item(depth))
            )
            branch_log_probs[0] = prefix_log_probs[depth] + np.logaddexp.reduce(
                lattice.log_prob[remaining_arcs]
            )
        costs = (
            np.log(rng.standard_exponential(len(branch_log_probs))) - branch_log_probs
        )
        # Keep only enough child nodes for the remaining samples, plus one for the threshold.
        n_needed = len(sampled_paths) - len(results) + 1
        for step in (
            costs.argpartition(n_needed)[:n_needed].tolist()
            if len(costs) > n_needed
            else range(len(costs))
        ):
            if costs[step] < np.inf:
                node = path[: depth + step], (
                    *(() if step else excluded),
                    path.item(depth + step),
                )
                heapq.heappush(
                    heap, (np.logaddexp(cost, costs[step]), next(tie_breaker), *node)
                )

    threshold = -heap[0][0] if heap else -np.inf
    return [
        Sample(ids, log_prob, _gumbel_log_survival(log_prob - threshold))
        for ids, log_prob in results
    ]


def _complete_path(
    lattice: _Lattice,
    prefix: np.ndarray,
    excluded: Sequence[int],
    sampled_path: _SampledPath,
    rng: np.random.Generator,
) -> np.ndarray:
    """Extend ``prefix`` by sampling to the end of its word, then append the remaining words from ``sampled_path``."""
    if not excluded:
        return sampled_path.arcs[sampled_path.word_bounds[0] :]
    completion = []
    state = lattice.source[excluded[0]]
    while state != _FINAL_STATE:
        completion.append(
            max(
                lattice.arcs_from(state, excluded),
                key=lambda arc: lattice.log_prob[arc] + rng.gumbel(),
            )
        )
        state = lattice.target[completion[-1]]
    head = np.concatenate([prefix, completion])
    n_words = np.count_nonzero(lattice.target[head] == _FINAL_STATE)
    return np.concatenate(
        [head, sampled_path.arcs[sampled_path.word_bounds[n_words] :]]
    )


def _gumbel_log_survival(location: float) -> float:
    """Return the log-probability that a Gumbel variable with the given location is positive."""
    return (
        location
        if location < -40
        else float(np.log(-np.expm1(-np.exp(min(location, 40)))))
    )
