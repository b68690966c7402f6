"""Connected components of a large graph, using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.operators.skew import lookup_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (``node``, ``other``) to ``root``, the smallest node in its component.

    The number of iterations grows logarithmically with the size of the largest component, and the edge count never
    increases. Neighbours are only aggregated to their minimum, so no task collects a high-degree node's adjacency list.
    """
    edges = checkpoint_and_free_shuffle(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint_and_free_shuffle(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["other"], "left").select(
        "node", coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return _canonicalize_edges(
        lookup_join(edges, min_neighbours, ["node"]).select(
            source_node.alias("node"), col("lowest").alias("other")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).count() == 0
