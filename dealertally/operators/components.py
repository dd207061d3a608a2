"""Connected components of a graph stored in a DataFrame.

The algorithm alternates "large-star" and "small-star" steps (Kiveris et al., Connected Components in
MapReduce and Beyond, 2014). The iteration count is logarithmic in component size, the edge count never
grows, and high-degree nodes are only aggregated or looked up, so their edges are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where("is_high = 1 AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``input_edges`` has two columns of the same sortable type. The smallest node of each component is
    omitted. Each iteration is materialized in ``scratch``, which also backs the result.
    """
    src, dst = input_edges.columns
    oriented_edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = scratch.keep(oriented_edges.where("high <> low").distinct())
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")
