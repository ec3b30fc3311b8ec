"""NumPy views of Arrow text columns for vectorised processing on executors.

Ragged data is stored as a flat array plus ``offsets``: row ``i`` is the slice ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ictalwatch.llm.documents import sanitize_text

# Keep slices small: intermediate arrays can be up to 100 times the size of the input text.
_SLICE_BYTES = 1 << 19


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with one SplitMix64 step. The mapping is bijective."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return row_indices, np.arange(offsets[-1]) - offsets[row_indices]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into contiguous row slices of about 512 KiB of text each."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _SLICE_BYTES
    )
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying ``iter_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to row slices of a text column in an Arrow UDF, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return arrow_udf(apply, result_type)(sanitize_text(text))


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _append_newlines(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Append a newline to each text so that words and sentences never span adjacent texts."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, after lowercasing A-Z and splitting on ASCII whitespace."""
    data, text_offsets = to_utf8_buffer(pc.ascii_lower(_append_newlines(texts)))
    starts, ends = _find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    # Read words in 8-byte blocks, shifting out any bytes of the last block that lie past the end of the word.
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    block_offsets = lengths_to_offsets((ends - starts + 7) // 8)
    word_indices, block_indices = offsets_to_indices(block_offsets)
    byte_positions = starts[word_indices] + 8 * block_indices
    bytes_left = ends[word_indices] - byte_positions
    blocks = uint64_view[byte_positions] << (8 * np.maximum(8 - bytes_left, 0)).astype(
        np.uint64
    )
    return np.add.reduceat(
        splitmix64(blocks + splitmix64(bytes_left)), block_offsets[:-1]
    ), np.searchsorted(starts, text_offsets)


class LetterRuns(NamedTuple):
    """Lowercased, newline-terminated texts as a flat array of code points, with the offsets of their letter runs."""

    points: np.ndarray
    is_letter: np.ndarray
    text_bounds: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray


def find_letter_runs(texts: pa.Array) -> LetterRuns:
    """Find runs of Unicode letters. Offsets match the original texts because lowercasing preserves their lengths."""
    lowercased = pc.utf8_lower(_append_newlines(texts))
    code_points = np.frombuffer(
        to_utf8_buffer(lowercased)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    return LetterRuns(
        code_points,
        is_letter,
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy()),
        *_find_runs(is_letter),
    )
