"""Compute the connected components of each site's graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roomsweep.kernels.geometry import label_components
from roomsweep.operators.skew import find_large_sites, repartition_by_keys
from roomsweep.workspace import materialize

_NODE_KEY = ["site_id", "node"]


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label every endpoint of ``edges`` (``node``, ``other``) with its ``component``.

    The label is one of the component's nodes. Graphs that fit in one task are solved locally. Larger graphs
    are first reduced by randomised contraction (Bögeholz, Brand and Todor, 2020), which merges a constant
    fraction of the nodes per iteration regardless of topology. ``edges`` is read multiple times.
    """
    edges = edges.select(*_NODE_KEY, "other")
    large_sites = find_large_sites(edges)
    if large_sites is None:
        return _in_tasks(edges)
    small_site_edges, large_site_edges = large_sites.split(edges)

    representatives = materialize(_choose_representatives(large_site_edges, seed))
    endpoint_columns = ["leader", "other_leader"]
    contracted = materialize(
        large_site_edges.join(representatives, _NODE_KEY)
        .join(
            representatives.toDF("site_id", "other", "other_leader"),
            ["site_id", "other"],
        )
        .select(
            "site_id",
            least(*endpoint_columns).alias("node"),
            greatest(*endpoint_columns).alias("other"),
        )
        .filter(col("node") != col("other"))
        .distinct()
    )
    labels = connected_components(contracted, seed + 1).withColumnRenamed(
        "node", "leader"
    )
    expanded = representatives.join(
        materialize(labels), ["site_id", "leader"], "left"
    ).select(*_NODE_KEY, coalesce("component", "leader").alias("component"))
    return _in_tasks(small_site_edges).unionByName(expanded)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``leader``): itself or a neighbour, whichever has the lowest hash."""
    endpoint_columns = ("node", "other")
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), name), col(name).alias("end"))
            for name in endpoint_columns
        )
    )
    return (
        edges.select(
            "site_id",
            explode(array(*endpoint_columns)).alias("node"),
            min_endpoint.alias("lower"),
        )
        .groupBy(*_NODE_KEY)
        .agg(F.min("lower")["end"].alias("leader"))
    )


def _in_tasks(edges: DataFrame) -> DataFrame:
    by_site = repartition_by_keys(edges, ["site_id"]).groupBy("site_id")
    return by_site.applyInArrow(
        label_components, "site_id bigint, node string, component string"
    )
