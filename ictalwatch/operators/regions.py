"""Alert spread across the scalp, modelled as connected components of alerts adjacent by electrode and time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    explode,
    expr,
    get,
    lag,
    lit,
    when,
)

from ictalwatch.functions import clock
from ictalwatch.operators.sequences import with_lookback_blocks
from ictalwatch.session import materialize
from ictalwatch.settings import WINDOWING, Windowing

_BLOCKS_PER_MERGE = 1024


def _find_local_components(links: pa.Table) -> pa.Table:
    """Run union-find on one group's edges, labelling each node with the smallest node ID in its component."""
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["other"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        # Union each edge's larger root into its smaller root, then apply path compression.
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    group_keys = links.select(["subject_id", "block"]).take(np.zeros(len(nodes), int))
    return group_keys.append_column("node", [nodes]).append_column(
        "root", [nodes[root]]
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its connected component.

    ``links`` is an edge list (``subject_id``, time ``block``, ``node``, ``other``). Components are found per block.
    A node shared by two blocks creates an edge between their roots, and these few cross-block edges are resolved
    recursively over blocks ``_BLOCKS_PER_MERGE`` times as long. A chain of any length therefore takes only a few
    passes, and a group holds at most one block's edges or the cross-block edges of ``_BLOCKS_PER_MERGE`` blocks.
    """
    schema = "subject_id STRING, block BIGINT, node BIGINT, root BIGINT"
    local_components = links.groupBy("subject_id", "block").applyInArrow(
        _find_local_components, schema
    )
    labels = materialize(
        local_components.groupBy("subject_id", "node").agg(
            F.min("block").alias("block"),
            F.min("root").alias("root"),
            collect_set("root").alias("roots"),
        )
    )
    cross_block_edges = labels.filter("size(roots) > 1").selectExpr(
        "subject_id",
        f"block DIV {_BLOCKS_PER_MERGE} AS block",
        "root AS node",
        "explode(roots) AS other",
    )
    if cross_block_edges.isEmpty():
        return labels.drop("roots")
    merged = find_connected_components(cross_block_edges).selectExpr(
        "subject_id", "node AS root", "root AS merged_root"
    )
    return labels.join(merged, ["subject_id", "root"], "left").selectExpr(
        "subject_id", "node", "block", "coalesce(merged_root, root) AS root"
    )


def assign_spread_regions(
    alerts: DataFrame, montage: Sequence[str], windowing: Windowing = WINDOWING
) -> DataFrame:
    """Label each alert on a montage channel with the origin and size of its region.

    Two alerts of a subject are adjacent if they are at most one hop apart and their channels share an electrode. A
    region is a connected component of alerts; its origin is its first alert, by time and then montage order.
    """
    channel_names = lit(list(montage))
    electrodes = lit([name.removesuffix(".1").split("-") for name in montage])
    # Node IDs sort by time and then by channel, so a region's smallest node ID is its origin.
    nodes = (
        alerts.withColumn(
            "position", (array_position(channel_names, col("channel")) - 1).cast("int")
        )
        .filter("position >= 0")
        .select(
            "subject_id",
            "ingest_time",
            (clock.epoch_micros("ingest_time") * len(montage) + col("position")).alias(
                "node"
            ),
            explode(get(electrodes, "position")).alias("electrode"),
        )
    )
    # Linking each alert to its predecessor on each electrode yields the same components as the full edge set.
    electrode_window = Window.partitionBy("subject_id", "block", "electrode").orderBy(
        "node"
    )
    is_adjacent = col("ingest_time") - lag("ingest_time").over(
        electrode_window
    ) <= clock.seconds(windowing.hop_s)
    neighbour = when(is_adjacent, lag("node").over(electrode_window)).otherwise(
        col("node")
    )
    blocks = with_lookback_blocks(nodes, "ingest_time", windowing.hop_s).repartition(
        "subject_id", "block"
    )
    components = find_connected_components(
        blocks.select("subject_id", "block", "node", neighbour.alias("other"))
    )

    region_block_keys = ["subject_id", "root", "block"]
    region_size = F.sum("count").over(Window.partitionBy("subject_id", "root"))
    sizes = (
        components.groupBy(region_block_keys)
        .count()
        .select(*region_block_keys, region_size.alias("region_size"))
    )

    def decode_channel(node_col: str) -> Column:
        return get(channel_names, expr(f"int(pmod({node_col}, {len(montage)}))"))

    def decode_time(node_col: str) -> Column:
        return clock.from_epoch_micros(
            expr(f"({node_col} - pmod({node_col}, {len(montage)})) DIV {len(montage)}")
        )

    return components.join(sizes, region_block_keys).select(
        "subject_id",
        decode_channel("node").alias("channel"),
        decode_time("node").alias("ingest_time"),
        decode_time("root").alias("origin_time"),
        decode_channel("root").alias("origin_channel"),
        "region_size",
    )
