"""Convert texts to sorted sets of shingle hashes and compare the sets within a tile."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ictalwatch.llm import batches


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if the Jaccard similarity of their shingles is at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased. A shorter text forms a single shingle.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage is from 1 to 100"
            )

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed for sets of these sizes to meet the similarity threshold."""
        return -(-self.min_percent * (size + other_size) // (100 + self.min_percent))

    def least_partner_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of any set that can match a set of the given size."""
        return -(-self.min_percent * size // 100)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    word_hashes, word_offsets = batches.hash_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_words), 0)
    hashes = padded
    for shift in range(1, shingle_words):
        hashes = batches.splitmix64(hashes[:-1]) + padded[shift:]
    n_words = np.diff(word_offsets)
    offsets = batches.lengths_to_offsets(
        np.maximum(n_words - shingle_words + 1, n_words > 0)
    )
    text_idx, pos = batches.offsets_to_indices(offsets)
    hashes = hashes[word_offsets[text_idx] + text_idx * shingle_words + pos]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_idx = np.flatnonzero((pos == 0) | (hashes != np.roll(hashes, 1)))
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


class Tile:
    """A group of similarly sized shingle sets, each with a bitmap signature.

    Each signature bit is the parity of the number of shingles that hash to it. Shared shingles cancel out, so the
    Hamming distance between signatures is at most the size of the sets' symmetric difference. This gives an upper
    bound on their overlap.
    """

    def __init__(self, texts: pa.ChunkedArray, similarity: SimilarityConfig) -> None:
        hashes, offsets = build_shingle_sets(texts, similarity.shingle_words)
        self._similarity = similarity
        self._sets = np.split(hashes, offsets[1:-1])
        self._sizes = np.diff(offsets)
        # Similar sets differ in only a fraction of their shingles, so those rarely collide at this width.
        n_bits = 64 * (8 + int(self._sizes.max()) // 64)
        bit_idx = batches.offsets_to_indices(offsets)[0] * n_bits + (
            hashes % np.uint64(n_bits)
        ).astype(np.int64)
        parities = (
            np.bincount(bit_idx, minlength=len(texts) * n_bits).astype(np.uint8) & 1
        )
        self._signatures = np.packbits(parities).view(np.uint64).reshape(len(texts), -1)

    def candidates(self, probe: int, others: np.ndarray) -> list[int]:
        """Return the indices in ``others`` that pass the size and signature filters against set ``probe``."""
        size = self._sizes[probe]
        other_sizes = self._sizes[others]
        distances = np.bitwise_count(
            self._signatures[others] ^ self._signatures[probe]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (size + other_sizes - distances) // 2, np.minimum(size, other_sizes)
        )
        return others[
            max_overlap >= self._similarity.least_overlap(size, other_sizes)
        ].tolist()

    def alike(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Return the indices in ``others`` whose exact overlap with set ``probe`` meets the similarity threshold."""
        if not (candidates := self.candidates(probe, others)):
            return others[:0]
        hashes = self._sets[probe]
        other_hashes = np.concatenate([self._sets[other] for other in candidates])
        is_shared = (
            hashes.take(hashes.searchsorted(other_hashes), mode="clip") == other_hashes
        )
        sizes = self._sizes[candidates]
        overlaps = np.add.reduceat(
            is_shared, batches.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return np.array(candidates)[
            overlaps >= self._similarity.least_overlap(len(hashes), sizes)
        ]

    def jaccard_if_alike(self, probe: int, other: int) -> float | None:
        """Return the exact Jaccard similarity of two sets, or None if it is below the threshold."""
        hashes = self._sets[probe]
        other_hashes = self._sets[other]
        overlap = np.count_nonzero(
            other_hashes.take(other_hashes.searchsorted(hashes), mode="clip") == hashes
        )
        is_similar = overlap >= self._similarity.least_overlap(
            len(hashes), len(other_hashes)
        )
        return (
            overlap / (len(hashes) + len(other_hashes) - overlap)
            if is_similar
            else None
        )
