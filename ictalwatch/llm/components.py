"""Connected components of an arbitrary graph, computed by iterative contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from ictalwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` in ``edges``, whose endpoint columns are ``one`` and ``other``.

    Each iteration labels every node with its minimum neighbour, itself included, and drops the resulting self-loops.
    Even iterations order nodes by id, which collapses stars and cliques immediately. Odd iterations order them by a
    reseeded hash, which shrinks any chain by a constant factor, so the number of iterations is logarithmic. Each
    iteration is materialized to truncate lineage and let Spark split skewed joins on high-degree nodes.
    """
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(one, other)) AS node", "one", "other"
        )
        min_neighbour = F.min(
            least(
                *(
                    _node_sort_key(column, len(label_mappings))
                    for column in ("one", "other")
                )
            )
        )
        label_mappings.append(
            materialize(
                endpoints.groupBy("node").agg(min_neighbour["node"].alias("label"))
            )
        )
        contracted_edges = relabel(
            relabel(edges, "one", label_mappings[-1]), "other", label_mappings[-1]
        ).filter("one <> other")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            ).distinct()
        )

    labels = label_mappings.pop()
    while label_mappings:
        labels = materialize(relabel(label_mappings.pop(), "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def _node_sort_key(node_col: str, iteration: int) -> Column:
    rank = xxhash64(lit(iteration), node_col) if iteration % 2 else lit(0)
    return struct(rank.alias("rank"), col(node_col).alias("node"))
