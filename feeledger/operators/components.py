"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Path lengths roughly
halve in every step and the number of edges never grows. A node's neighbors are aggregated to
their minimum and never collected, so the cost of a high-degree node is linear in its edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    directed_edges = materialize(
        edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS target")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("target", "root")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its target points to, if any."""
    target_minimums = _min_neighbors(edges).withColumnRenamed("node", "target")
    joined = lookup(edges, target_minimums, ["target"], "left")
    return joined.selectExpr("node", "coalesce(lowest, target) AS target")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target and connect its other targets to that minimum."""
    return (
        lookup(edges, _min_neighbors(edges), ["node"])
        .selectExpr("if(target = lowest, node, target) AS node", "lowest AS target")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of 1."""
    return (
        edges.selectExpr("stack(2, node, 1, target, 0) AS (id, outgoing)")
        .groupBy("id")
        .agg(F.expr("sum(outgoing) > 0 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
