"""An inverted trigram index for finding the documents that may match a regular expression.

A pattern is compiled to a Boolean query over the trigrams that every match must contain (Cox, 2012). The index is
split into shards of half a megabyte of text, each a row with its own documents and postings. Posting lists therefore
don't grow with the corpus, and fetching candidate texts needs no shuffle. Trigrams are built from UTF-8 bytes, with
ASCII letters lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    posexplode,
    transform,
    try_element_at,
)

from ictalwatch.llm import batches
from ictalwatch.llm.documents import sanitize_text

_SHARD_SCHEMA = "documents ARRAY<STRUCT<doc_id: BIGINT, text: STRING>>, postings MAP<INT, ARRAY<INT>>"
# A subpattern that matches more distinct strings than this is treated as if it could match anything.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over ``parts``, which are trigrams or nested queries."""

    needs_all: bool
    parts: tuple[Query | bytes, ...]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, bytes) else part.trigrams())
        }


MATCH_ALL = Query(needs_all=True, parts=())


def regex_to_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for the pattern under ``re.ASCII``.

    Returns ``MATCH_ALL`` if no trigram is required.
    """
    return _as_query(_analyse_sequence(regex_parser.parse(pattern, re.ASCII)))


def build_index(docs: DataFrame, only_for: Sequence[Query] | None = None) -> DataFrame:
    """Index ``docs`` into shards, each with ``documents`` and ``postings`` from trigrams to positions in that array.

    A full index can be stored and searched for any pattern. An index built with ``only_for`` contains only those
    queries' trigrams and must not be used for other queries. Null text is indexed as an empty string.
    """
    codes = (
        None
        if only_for is None
        else [
            _encode_trigram(trigram)
            for query in only_for
            for trigram in query.trigrams()
        ]
    )

    def index_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, codes is None)
        is_indexed[codes or []] = True
        return (
            _build_shard(batch, is_indexed)
            for batch in batches.slice_batches(record_batches)
        )

    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(index_partition, _SHARD_SCHEMA)


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return every indexed ``doc_id`` and ``text`` with ``fulfils``, an array holding one match flag per query."""
    hits = index.select(
        "documents",
        array(*map(_evaluate_query, queries)).cast("array<array<int>>").alias("hits"),
    )
    exploded = hits.select("hits", posexplode("documents").alias("place", "document"))
    matches = transform(
        "hits",
        lambda positions: coalesce(array_contains(positions, col("place")), lit(True)),
    )
    return exploded.select("document.*", matches.alias("fulfils"))


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def _build_shard(batch: pa.RecordBatch, is_indexed: np.ndarray) -> pa.RecordBatch:
    data, offsets = batches.to_utf8_buffer(pc.ascii_lower(batch["text"]))
    data_i32 = data.astype(np.int32)
    codes = data_i32[:-2] << 16 | data_i32[1:-1] << 8 | data_i32[2:]
    starts = np.flatnonzero(is_indexed[codes])
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    entries = np.unique(
        (codes[starts].astype(np.int64) << 32 | doc_idx)[
            starts + 3 <= offsets[doc_idx + 1]
        ]
    )
    trigrams, lengths = np.unique((entries >> 32).astype(np.int32), return_counts=True)
    posting_lists = batches.list_array(
        entries.astype(np.int32), batches.lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "documents": batches.list_array(
                batch.to_struct_array(), np.array([0, len(batch)])
            ),
            "postings": pa.MapArray.from_arrays(
                [0, len(trigrams)], trigrams, posting_lists
            ),
        }
    )


def _evaluate_query(query: Query | bytes) -> Column:
    """Return the positions of a shard's documents that satisfy the query. Null means all documents."""
    if isinstance(query, bytes):
        return coalesce(
            try_element_at("postings", lit(_encode_trigram(query))),
            array().cast("array<int>"),
        )
    if query == MATCH_ALL:
        return lit(None).cast("array<int>")
    return reduce(
        array_intersect if query.needs_all else array_union,
        map(_evaluate_query, query.parts),
    )


# Analysing a subpattern yields either the exact set of strings that it matches or a trigram query.
_RegexInfo = frozenset[bytes] | Query
_EMPTY_MATCH = frozenset([b""])


def _all_of(known: Iterable[_RegexInfo]) -> Query:
    parts = [query for query in map(_as_query, known) if query != MATCH_ALL]
    return parts[0] if len(parts) == 1 else Query(True, tuple(parts))


def _any_of(known: Iterable[_RegexInfo]) -> Query:
    parts = tuple(map(_as_query, known))
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else parts[0] if len(parts) == 1 else Query(False, parts)
    )


def _as_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Analyse a concatenation, merging adjacent exact string sets to capture trigrams that span them."""
    segments: list[_RegexInfo] = [_EMPTY_MATCH]
    for info in (_analyse_node(opcode.name, argument) for opcode, argument in nodes):
        last = segments[-1]
        if (
            isinstance(last, frozenset)
            and isinstance(info, frozenset)
            and len(last) * len(info) <= _MAX_EXACT_STRINGS
        ):
            segments[-1] = frozenset(
                prefix + suffix for prefix in last for suffix in info
            )
        else:
            segments.append(info)
    return segments[0] if len(segments) == 1 else _all_of(segments)


def _analyse_alternation(branches: Sequence[_RegexInfo]) -> _RegexInfo:
    if (
        all(isinstance(branch, frozenset) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return frozenset().union(*branches)
    return _any_of(branches)


def _analyse_node(opcode: str, argument: object) -> _RegexInfo:
    match opcode, argument:
        case "LITERAL", code:
            return frozenset([chr(code).encode(errors="replace").lower()])
        case "IN", members:
            return _analyse_alternation(
                [_analyse_node(kind.name, member) for kind, member in members]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, nodes) if not added_flags & re.UNICODE:
            return _analyse_sequence(nodes)
        case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, nodes):
            return _analyse_alternation([_EMPTY_MATCH, _analyse_sequence(nodes)])
        case "MAX_REPEAT" | "MIN_REPEAT", (min_repeats, _, nodes):
            return _as_query(_analyse_sequence([*nodes] * min(min_repeats, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _EMPTY_MATCH
    return MATCH_ALL
