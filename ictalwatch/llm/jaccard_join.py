"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Sets are compared in *tiles* within a size band, where bitmap signatures bound their overlap before it is computed
exactly. Banding alone would still be quadratic in the corpus size, so a prefix filter first partitions each band
into *cells*:

1. Shingles are ranked by ascending document frequency. Similar sets must share a shingle in their prefixes, so
   documents whose prefix shingles are all unique to them are pruned immediately. This covers most documents.
2. Identical sets are deduplicated. Each remaining set is assigned to the *leaders* of its prefix shingles, where a
   leader is the lowest-id set with that shingle in its indexing prefix. A cell contains a leader's sets in one band,
   plus sets replicated from the next band up (``is_guest``).
3. Each cell is salted into task-sized *chunks* (the ``lot`` column). A tile is a pair of chunks from the same cell.

No step can miss a link (a pair that meets the similarity threshold), and cell size is not capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    every,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ictalwatch.llm import batches, tally
from ictalwatch.llm.components import connected_components, relabel
from ictalwatch.llm.documents import row_key, replicate_rows, sanitize_text
from ictalwatch.llm.shingle_sets import SimilarityConfig, Tile, build_shingle_sets
from ictalwatch.session import materialize

_CELL_KEY = ["leader", "band"]
_PROFILE_SCHEMA = (
    "row_key STRUCT<doc_id: BIGINT, content: BIGINT>, n_shingles BIGINT, "
    "set_id BINARY, text STRING, prefix ARRAY<STRUCT<shingle: BIGINT, can_lead: BOOLEAN>>"
)


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task processes at a time. They don't affect results."""

    block_bytes: int = tally.BLOCK_BYTES
    lot_sets: int = 1024
    lot_shingles: int = 500_000


class JaccardSelfJoin:
    """Similarity self-join that links rows of ``docs`` (``doc_id``, ``text``) with similar texts.

    Text that is null or has no words has no shingles and no links. Repeated rows are linked like any other duplicates.
    Other columns are ignored. Shingles are compared by their 64-bit hashes.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        limits: TaskLimits = TaskLimits(),
    ) -> None:
        self._docs, self._similarity = docs, similarity
        self._profiles = materialize(_profiles(docs, similarity, limits.block_bytes))
        self._candidates = self._profiles.filter("set_id IS NOT NULL")
        self._members = materialize(_assign_cells(self._candidates, similarity, limits))

    def components(self, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows).

        ``component_id`` is the minimum id in the connected component, and is null only if all its ids are null.
        ``count_links`` adds ``n_links`` as in ``link_counts``, which also requires comparing already connected pairs.
        """
        columns = [
            "row_key.doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "component_size",
        ]
        if not count_links:
            return self._components(self._profiles, self._labels()).select(columns)
        labels = connected_components(
            self._tile_counts.filter("one <> other").select("one", "other")
        )
        return self._components(self._with_link_counts(), labels).select(
            *columns, "n_links"
        )

    def survivors(self) -> DataFrame:
        """Return the minimum-id row of each component, unchanged. Repeated rows without words are deduplicated too."""
        keep_keys = (
            self._components(self._profiles, self._labels())
            .filter("row_key = first")
            .select("row_key")
            .distinct()
        )
        return replicate_rows(
            self._docs, row_key("text"), keep_keys.withColumn("copies", lit(1))
        )

    def links(self) -> DataFrame:
        """Return one row per link between distinct sets: ``one_id`` < ``other_id``, and their ``jaccard`` similarity.

        A set is identified by its minimum ``doc_id``; use ``copies`` to find the other documents that share it.
        """
        edges = self._set_links
        set_names = materialize(self._set_names())
        for side in ("one", "other"):
            edges = edges.join(set_names.toDF(side, f"{side}_name"), side)
        id_cols = "one_name", "other_name"
        return edges.select(
            least(*id_cols).alias("one_id"),
            greatest(*id_cols).alias("other_id"),
            "jaccard",
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it, including duplicates.

        Rows with identical sets are counted without being paired. Like ``links``, this compares all pairs of distinct
        near-duplicates, but tiles emit only counts.
        """
        return self._with_link_counts().select("row_key.doc_id", "n_links")

    def copies(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``set_name`` that identifies its shingle set in ``links``."""
        named = self._candidates.join(materialize(self._set_names()), "set_id").select(
            "row_key.doc_id", "set_name"
        )
        singletons = self._profiles.filter("set_id IS NULL").selectExpr(
            "row_key.doc_id", "row_key.doc_id AS set_name"
        )
        return named.unionByName(singletons)

    @cached_property
    def _set_links(self) -> DataFrame:
        """All links between distinct sets, deduplicated because a pair may be compared in several cells."""
        edges = self._compare(
            _salt_cells(self._members).withColumn("n_open_lots", col("n_lots")),
            all_links=True,
        )
        ordered = edges.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "jaccard"
        )
        return materialize(ordered.distinct())

    def _set_names(self) -> DataFrame:
        return self._candidates.groupBy("set_id").agg(
            F.min("row_key.doc_id").alias("set_name")
        )

    @cached_property
    def _tile_counts(self) -> DataFrame:
        """Per-tile link counts for each linked set (``one``), with its component's representative set (``other``)."""
        sets = self._candidates.groupBy("set_id").agg(
            F.min("text").alias("text"), count("*").alias("n_rows")
        )
        leaders = self._members.groupBy("set_id").agg(
            collect_set("leader").alias("leaders")
        )
        members = _salt_cells(self._members).withColumn("n_open_lots", col("n_lots"))
        similarity = self._similarity

        def count_edges(key: tuple, rows: pa.Table) -> pa.Table:
            n_links, component = _count_tile_edges(
                rows, key[0].as_py(), key[-1].as_py(), similarity
            )
            counts = pa.table(
                {
                    "one": rows["set_id"],
                    "other": rows["set_id"].take(component),
                    "n_links": n_links,
                }
            )
            return counts.filter(n_links > 0)

        tiles = _group_into_tiles(members, sets.join(leaders, "set_id"))
        return materialize(
            tiles.applyInArrow(count_edges, "one BINARY, other BINARY, n_links BIGINT")
        )

    def _with_link_counts(self) -> DataFrame:
        """Return the row profiles with an added ``n_links`` column."""
        duplicate_counts = self._candidates.groupBy("set_id").agg(
            (count("*") - 1).alias("n_links")
        )
        partial_counts = duplicate_counts.union(
            self._tile_counts.select("one", "n_links")
        )
        counts = materialize(
            partial_counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        )
        singletons = self._profiles.filter("set_id IS NULL").selectExpr(
            "*", "0L AS n_links"
        )
        return self._candidates.join(counts, "set_id").unionByName(singletons)

    @staticmethod
    def _components(profiles: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's key and counts, with the key of its component's canonical row in ``first``."""
        profiles = profiles.drop("text", "prefix").withColumnRenamed(
            "set_id", "component"
        )
        rows = materialize(
            relabel(profiles.filter("component IS NOT NULL"), "component", labels)
        )
        min_key = F.min(struct(isnull("row_key.doc_id").alias("has_no_id"), "row_key"))[
            "row_key"
        ]
        groups = materialize(
            rows.groupBy("component").agg(
                min_key.alias("first"), count("*").alias("component_size")
            )
        )
        singletons = profiles.filter("component IS NULL").selectExpr(
            "*", "row_key AS first", "1L AS component_size"
        )
        return rows.join(groups, "component").unionByName(singletons)

    def _labels(self) -> DataFrame:
        """Label each linked set with its connected component, skipping redundant comparisons.

        The first pass compares each chunk only with the first chunk of its cell. This resolves small cells, and
        connects most of a large near-duplicate cluster in linear time. The second pass compares the sets outside a
        cell's largest component with the whole cell.
        """
        members = _salt_cells(self._members)
        edges = materialize(self._compare(members.withColumn("n_open_lots", lit(1))))
        labels = connected_components(edges)
        oversized = members.filter("n_lots > 1").select(self._members.columns)
        if oversized.isEmpty():
            return labels
        new_edges = materialize(
            self._compare(
                _resalt_by_component(materialize(relabel(oversized, "known", labels)))
            )
        )
        if new_edges.isEmpty():
            return labels
        return connected_components(
            new_edges.select("one", "other").union(labels.select("node", "label"))
        )

    def _compare(self, members: DataFrame, all_links: bool = False) -> DataFrame:
        """Group the members into tiles and return the links found in each."""
        tiles = _group_into_tiles(
            members, self._candidates.groupBy("set_id").agg(F.min("text").alias("text"))
        )
        similarity = self._similarity

        def find_edges(key: tuple, rows: pa.Table) -> pa.Table:
            edges = np.array(
                list(_find_tile_edges(rows, key[-1].as_py(), similarity, all_links))
            ).reshape(-1, 3)
            left, right = (
                rows["set_id"].take(edges[:, side].astype(np.int64)) for side in (0, 1)
            )
            return pa.table({"one": left, "other": right, "jaccard": edges[:, 2]})

        return tiles.applyInArrow(
            find_edges, "one BINARY, other BINARY, jaccard DOUBLE"
        )


def _profiles(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute each row's shingle count, plus the set digest, text and prefix of rows that are join candidates."""
    blocks = tally.partition_into_blocks(
        docs.select(row_key("text").alias("row_key"), sanitize_text().alias("text")),
        block_bytes,
    )
    # Shingles are counted by the leading bits of their hashes. About one in sixty collides with another, which is
    # harmless: its frequency is overestimated equally for every document.
    key_bits = min(blocks.n_bytes.bit_length() + 3, 64)

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - key_bits)

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            truncate_hashes(
                build_shingle_sets(block["text"], similarity.shingle_words)[0]
            ),
            return_counts=True,
        )

    def build_profiles(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        hashes, offsets = build_shingle_sets(block["text"], similarity.shingle_words)
        frequencies = corpus_counts[
            np.unique(truncate_hashes(hashes), return_inverse=True)[1]
        ]
        prefixes = _shared_prefixes(hashes, frequencies, offsets, similarity)
        is_candidate = np.diff(prefixes.offsets) > 0
        sets = zip(np.split(hashes, offsets[1:-1]), is_candidate)
        return pa.table(
            {
                "row_key": block["row_key"].cast(
                    pa.struct({"doc_id": pa.int64(), "content": pa.int64()})
                ),
                "n_shingles": np.diff(offsets),
                "set_id": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles) if eligible else None
                        for shingles, eligible in sets
                    ],
                    pa.binary(),
                ),
                "text": block["text"].take(
                    pa.array(np.arange(len(block)), mask=~is_candidate)
                ),
                "prefix": prefixes,
            }
        )

    return tally.map_with_corpus_counts(
        blocks, count_shingles, build_profiles, _PROFILE_SCHEMA, key_bits
    )


def _shared_prefixes(
    hashes: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.ListArray:
    """Return the shingles in each set's probing prefix that also occur in another document.

    The probing prefix holds enough of a set's rarest shingles that any similar set must contain one. In the smaller
    set of a link, that shingle falls within the shorter indexing prefix, whose entries are flagged ``can_lead``.
    """
    sizes = np.diff(offsets)
    probe_lengths = sizes - similarity.least_partner_size(sizes) + 1
    index_lengths = sizes - similarity.least_overlap(sizes, sizes) + 1
    text_idx, rank = batches.offsets_to_indices(offsets)
    # The sort is stable, so shingles with equal frequency stay in hash order.
    ranked = np.argsort(text_idx << 40 | frequencies, kind="stable")
    selected = np.flatnonzero(
        (rank < probe_lengths[text_idx]) & (frequencies[ranked] > 1)
    )
    entries = batches.struct_array(
        shingle=hashes[ranked[selected]].view(np.int64),
        can_lead=rank[selected] < index_lengths[text_idx[selected]],
    )
    return batches.list_array(entries, np.searchsorted(selected, offsets))


def _assign_cells(
    candidates: DataFrame, similarity: SimilarityConfig, limits: TaskLimits
) -> DataFrame:
    """Return one row per distinct set and assigned cell, with ``load`` as the fraction of a chunk the set occupies."""
    sets = candidates.select("set_id", "n_shingles", "prefix").dropDuplicates(
        ["set_id"]
    )
    postings = sets.select("set_id", "n_shingles", inline("prefix"))
    leader = F.min(when(col("can_lead"), col("set_id")))
    leaders = postings.groupBy("shingle").agg(
        when((count("*") > 1) & leader.isNotNull(), xxhash64(leader))
    )
    assignments = postings.join(
        materialize(leaders.toDF("shingle", "leader").dropna()), "shingle"
    )

    # A band is slightly wider than the maximum size ratio of similar sets, so they fall in the same or adjacent bands.
    size_band = floor(log("n_shingles") / math.log(101 / similarity.min_percent))
    exploded_bands = posexplode(array(size_band, size_band - 1)).alias(
        "is_guest", "band"
    )
    load = greatest(col("n_shingles") / limits.lot_shingles, lit(1 / limits.lot_sets))
    return (
        assignments.select("leader", "set_id", "n_shingles")
        .distinct()
        .select(
            "leader",
            "set_id",
            least(load, lit(1.0)).cast("decimal(12, 9)").alias("load"),
            exploded_bands,
        )
        .withColumns({"is_guest": col("is_guest") > 0, "known": col("set_id")})
    )


def _salt(n_chunks: Column | str) -> Column:
    return pmod(xxhash64("set_id"), n_chunks)


def _salt_cells(members: DataFrame) -> DataFrame:
    """Drop cells that can't contain a link, and salt the members of each remaining cell into ``n_lots`` chunks."""
    can_link = (count("*") > 1) & ~every("is_guest")
    cells = members.groupBy(_CELL_KEY).agg(
        when(can_link, ceil(F.sum("load")).cast("bigint")).alias("n_lots")
    )
    return members.join(materialize(cells.dropna()), _CELL_KEY).withColumn(
        "lot", _salt("n_lots")
    )


def _resalt_by_component(members: DataFrame) -> DataFrame:
    """Re-salt cells so the first ``n_open_lots`` chunks hold the sets outside the largest ``known`` component."""
    component_loads = members.groupBy(*_CELL_KEY, "known").agg(
        F.sum("load").alias("load")
    )
    cells = component_loads.groupBy(_CELL_KEY).agg(
        F.max(struct("load", "known"))["known"].alias("core"),
        ceil(F.max("load")).cast("bigint").alias("n_core_lots"),
        ceil(F.sum("load") - F.max("load")).cast("bigint").alias("n_open_lots"),
    )
    chunk_id = when(
        col("known") == col("core"), col("n_open_lots") + _salt("n_core_lots")
    )
    return members.join(
        materialize(cells.filter("n_open_lots > 0")), _CELL_KEY
    ).withColumns(
        {
            "lot": chunk_id.otherwise(_salt("n_open_lots")),
            "n_lots": col("n_open_lots") + col("n_core_lots"),
        }
    )


def _group_into_tiles(members: DataFrame, sets: DataFrame) -> GroupedData:
    """Join members to ``sets`` and group by tile, pairing a cell's first ``n_open_lots`` chunks with all its chunks."""
    n_tiles = when(col("lot") < col("n_open_lots"), col("n_lots")).otherwise(
        col("n_open_lots")
    )
    exploded = members.join(sets, "set_id").withColumn(
        "met", explode(sequence(lit(0), n_tiles - 1))
    )
    tile = array(least("lot", "met"), greatest("lot", "met")).alias("tile")
    return exploded.select(
        *_CELL_KEY, tile, "lot", "known", "is_guest", *sets.columns
    ).groupBy(*_CELL_KEY, "tile")


def _count_tile_edges(
    rows: pa.Table, leader: int, chunk_ids: list[int], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's count of linked documents in the tile, and the row index of its component's representative.

    Sets that share several leaders are compared only under the smallest one, so each link is counted once.
    """
    tile = Tile(rows["text"], similarity)
    is_replica = rows["is_guest"].to_numpy()
    n_rows = rows["n_rows"].to_numpy()
    leader_lists = rows["leaders"].combine_chunks()
    leaders = leader_lists.flatten().to_numpy()
    parent_idx = leader_lists.value_parent_indices().to_numpy()
    smaller_leaders = leaders[leaders < leader]
    parent_idx = parent_idx[leaders < leader]
    n_links = np.zeros(len(rows), np.int64)
    component = np.arange(len(rows))
    left_rows, right_rows = (
        np.flatnonzero(rows["lot"].to_numpy() == chunk_id) for chunk_id in chunk_ids
    )
    for pos, left in enumerate(left_rows.tolist()):
        compared_elsewhere = is_replica & is_replica[left]
        compared_elsewhere[
            parent_idx[np.isin(smaller_leaders, smaller_leaders[parent_idx == left])]
        ] = True
        candidates = (
            right_rows[pos + 1 :] if chunk_ids[0] == chunk_ids[1] else right_rows
        )
        if len(
            matches := tile.alike(left, candidates[~compared_elsewhere[candidates]])
        ):
            n_links[left] += n_rows[matches].sum()
            n_links[matches] += n_rows[left]
            component[np.isin(component, component[matches])] = component[left]
    return n_links, component


def _find_tile_edges(
    rows: pa.Table, chunk_ids: list[int], similarity: SimilarityConfig, all_links: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield links between a tile's two chunks by row index; unless ``all_links``, only those that merge components.

    Pairs of replicated sets (``is_guest``) are skipped because they are compared in their own band's cell.
    """
    tile = Tile(rows["text"], similarity)
    is_replica = rows["is_guest"].to_numpy()
    component = (
        rows["known"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    left_rows, right_rows = (
        np.flatnonzero(rows["lot"].to_numpy() == chunk_id) for chunk_id in chunk_ids
    )
    for pos, left in enumerate(left_rows.tolist()):
        candidates = (
            right_rows[pos + 1 :] if chunk_ids[0] == chunk_ids[1] else right_rows
        )
        candidates = candidates[
            (component[candidates] != component[left])
            & ~(is_replica[candidates] & is_replica[left])
        ]
        for right in tile.candidates(left, candidates):
            if component[right] != component[left] and (
                jaccard := tile.jaccard_if_alike(left, right)
            ):
                yield left, right, jaccard
                if not all_links:
                    component[component == component[right]] = component[left]
