"""Connected components of a graph represented as an edge list."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.operators.joins import null_safe_join
from tillfold.session import resolve_output_dir


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which at least halve a path's length per iteration. Each iteration
    is checkpointed to Parquet to truncate lineage and give the planner accurate size statistics.
    """
    spark = edges.sparkSession
    checkpoint_dir = resolve_output_dir(spark, None)
    for iteration in itertools.count():
        edges.write.parquet(f"{checkpoint_dir}/{iteration}")
        edges = spark.read.schema(edges.schema).parquet(f"{checkpoint_dir}/{iteration}")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = symmetric_edges.groupBy("centre").agg(
        F.expr("least(centre, min(neighbour)) AS root")
    )
    larger_neighbours = symmetric_edges.filter("neighbour > centre")
    return null_safe_join(larger_neighbours, min_nodes, ["centre"]).selectExpr(
        "neighbour AS node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.expr("min(root) AS smallest"))
    return (
        null_safe_join(edges, min_nodes, ["node"])
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbourhoods = _symmetrize_edges(edges).groupBy("centre")
    node_status = neighbourhoods.agg(
        F.expr("count(*) > 1 AND any(neighbour < centre) AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
