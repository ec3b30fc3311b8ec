"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

_LANE_ITEMS = 64


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of every span in each sequence's best labelling, in item order.

    ``scores`` is an integer array of shape (labels, items), and ``offsets`` splits the items into sequences. Ties
    favour extending the current span over switching labels, and then the lower label.
    """
    has_items = np.diff(offsets) > 0
    is_seq_start = np.zeros(scores.shape[1], bool)
    is_seq_start[offsets[:-1][has_items]] = True
    gaps = _forward_pass(scores, is_seq_start, penalty)

    # The best path to a label switches from the top-scoring label wherever its previous score gap exceeds the penalty.
    is_span_start = is_seq_start | np.roll(gaps > penalty, 1, axis=1)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(is_seq_start), dtype=np.int32), axis=1
    )
    label_at_start = np.full(len(is_seq_start), -1)
    last = offsets[1:][has_items] - 1
    while len(last):
        label = gaps[:, last].argmin(axis=0)
        first = backpointers[label, last]
        label_at_start[first] = label
        last = first[~is_seq_start[first]] - 1
    span_starts = np.flatnonzero(label_at_start >= 0)
    return span_starts, label_at_start[span_starts]


def _forward_pass(
    scores: np.ndarray, is_seq_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, per label and item, the score gap between the best path ending there and the best path over all labels.

    Items are split into lanes that are processed in parallel. A lane's gaps quickly become independent of their initial
    values, so each lane starts from a guess and is recomputed until its initial gaps match the previous lane's final
    gaps. This gives exactly the sequential result, usually within three passes (Maleki et al., 2014).
    """
    n_labels, n_items = scores.shape
    padding = -n_items % _LANE_ITEMS
    scores_by_step = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_labels, -1, _LANE_ITEMS)
        .transpose(2, 0, 1)
    )
    # There is no switching penalty at the start of a sequence.
    penalties = (
        np.pad(np.where(is_seq_start, 0, penalty).astype(scores.dtype), (0, padding))
        .reshape(-1, _LANE_ITEMS)
        .T
    )
    gaps = np.empty(scores_by_step.shape, scores.dtype)
    initial_gaps = np.zeros_like(gaps[0])
    stale_lanes = np.arange(gaps.shape[2])
    while len(stale_lanes):
        gap = initial_gaps.take(stale_lanes, axis=1)
        steps = scores_by_step.take(stale_lanes, axis=2)
        for step, step_penalty in zip(steps, penalties.take(stale_lanes, axis=1)):
            step -= np.minimum(gap, step_penalty)
            gap = np.subtract(step.max(axis=0), step, out=step)
        gaps[:, :, stale_lanes] = steps
        stale_lanes = 1 + np.flatnonzero(
            (gaps[-1, :, :-1] != initial_gaps[:, 1:]).any(axis=0)
        )
        initial_gaps[:, 1:] = gaps[-1, :, :-1]
    return gaps.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_items]
