"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.scratch import materialize, summary


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``raw_edges`` has two columns of node IDs, in either order. Root nodes have no output row of
    their own. Edges with a null endpoint, self-loops and duplicate edges are ignored.

    Neighbours are only aggregated to their minimum and joined, so high-degree nodes are handled by
    map-side aggregation and skew join splitting. Each iteration is materialized as a table.
    """
    endpoints = [raw_edges[name] for name in raw_edges.columns]
    edges = raw_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summary(edges, ["node"], F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(new_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "side", "end")
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("side") == "node").alias("is_leaf"),
    )
    return degrees.where(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
