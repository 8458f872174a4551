"""Connected components of an undirected graph.

Follows the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length
of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchScope, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", col("parent").alias("neighbour"))
    backward = struct(col("parent").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .toDF("parent", "lowest")
    )
    return lookup_join(edges, min_parents, "parent").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, min_parents, "node")
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node id in its component.

    ``links`` is an edge list with two columns of node ids. Roots have no row of their own.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    with ScratchScope(links.sparkSession) as scratch:
        edges = materialize(edges.filter(col("node") != col("parent")).distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)))
            scratch.free(keep_last=1)
        return scratch.keep(edges.toDF("node", "root"))
