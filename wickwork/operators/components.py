"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain of any length converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from wickwork.session import checkpoint


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("neighbour"),
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    Both join sides come directly from a shuffle, so Spark can split partitions skewed by high-degree nodes.
    """
    min_neighbours = checkpoint(
        edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("least"))
    )
    return edges.join(min_neighbours.hint("merge"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return checkpoint(
        edges_to_larger.select("neighbour", "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    new_edges = _with_min_neighbour(edges).select(
        explode(array("node", "neighbour")), "least"
    )
    return checkpoint(
        new_edges.toDF("node", "neighbour")
        .filter(col("node") != col("neighbour"))
        .distinct()
    )
