"""Connected components of the duplicate graph, by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Edges
never pass through the driver, and the edges of a high-degree node are pre-aggregated and joined
rather than collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.frames import Steps, join_on_skewed_keys


def find_component_roots(links: DataFrame, steps: Steps) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list.

    The root is the minimum node id in the connected component.
    """
    endpoint_cols = links.columns
    oriented_edges = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = steps.table(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        large_star_edges = steps.table(_large_star(edges), "links")
        steps.release(edges)
        edges = steps.table(_small_star(large_star_edges), "links")
        steps.release(large_star_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        F.bool_or(F.col("role") == "node").alias("has_root"),
        F.count("*").alias("degree"),
    )
    return node_stats.filter(F.col("has_root") & (F.col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    root_min_neighbours = _min_neighbours(edges).toDF("root", "least")
    joined = join_on_skewed_keys(edges, root_min_neighbours, "root", how="left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_on_skewed_keys(edges, _min_neighbours(edges), "node")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
