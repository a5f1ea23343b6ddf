"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration halves path lengths, so even long chains converge quickly. A node's neighbours
are only aggregated or joined, never collected, so nodes of any degree are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import join_null_safe
from lotledger.sources.storage import materialize, successive_results


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its component.

    Root nodes get no row of their own. Each iteration is checkpointed to shared storage, so losing an
    executor recomputes at most one iteration. A checkpoint is deleted once the next has been written.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    with successive_results(edge_list.sparkSession) as checkpoint:
        edges = checkpoint(oriented_edges.filter("node != root").distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)).distinct())
        return materialize(edges)


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: if an edge's root has smaller neighbours, redirect the edge to the smallest."""
    next_roots = _min_roots(edges).withColumnRenamed("node", "root")
    return join_null_safe(edges, next_roots, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: attach each node and its other roots to its minimum root."""
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_null_safe(edges, _min_roots(edges), ["node"]).select(
        child_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "member")
    )
    node_degrees = endpoints.groupBy("member").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return node_degrees.filter("side = 0 AND edges > 1").count() == 0
