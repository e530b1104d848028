"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the longest path length, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.aggregates import count_by
from examlake.operators.skew import lookup_join
from examlake.sources.scratch import cached, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its component's `root` (minimum node) and `size`.

    `edges` has two columns, one per endpoint.
    """
    stars = component_stars(edges)
    roots = materialize(count_by(stars, ["low"], "leaves"))
    members = lookup_join(stars, roots, ["low"]).unionByName(
        roots.withColumn("high", F.col("low"))
    )
    return members.select("high", "low", F.col("leaves") + 1).toDF(
        "node", "root", "size"
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """Materialize an edge from each non-root node (`high`) to its component's minimum (`low`)."""
    edges = materialize(
        edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    with cached(_min_neighbours(edges, "low")) as min_neighbours:
        joined = lookup_join(edges, min_neighbours, ["low"])
        return materialize(
            joined.select("high", F.coalesce("lowest", "low").alias("low"))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with cached(_min_neighbours(edges, "high")) as min_neighbours:
        joined = lookup_join(edges, min_neighbours, ["high"])
        return materialize(joined.select(high, "lowest").toDF("high", "low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    violates_star = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
