"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in path length, and a node's neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tianguis.operators.joins import join_aggregate
from tianguis.sources.scratch import materialise, replace_materialised


def find_connected_components(
    memberships: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Connect nodes that share a key, and return each node with the ``root`` of its component.

    The root is the component's minimum node. Roots and isolated nodes have no output row.
    """
    min_nodes = (
        memberships.groupBy(key_col)
        .agg(F.min(node_col).alias("low"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    pairs = join_aggregate(memberships, min_nodes, [key_col]).select(
        col(node_col).alias("high"), "low"
    )
    edges = materialise(pairs.filter(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = replace_materialised(edges, _small_star(_large_star(edges)))
    return edges.select(col("high").alias(node_col), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregate(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_aggregate(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("degree") > 1)).isEmpty()
