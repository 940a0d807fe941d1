"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is checkpointed to a scratch table in shared storage, so query plans stay short and a
lost executor costs at most one pass. Only scalars, such as convergence metrics, reach the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.operators.joins import Join, choose_join, join_lookup
from moodlake.sources.scratch import materialize, release, replace_materialized

# Adjacency lists longer than this are split into shards that are joined separately.
LINKS_PER_SHARD = 10_000

_STEPS_PER_PASS = 6


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow (node, parent) edges, one per node, to a root: an ancestor that has no parent.

    Returns `node`, `root` and `depth` for each child node that reaches a root; nodes on or below
    a cycle are omitted. Uses pointer jumping, so depth d takes about log2(d) passes.
    """
    return _resolve_roots(edges).filter("done").drop("done")


def _resolve_roots(edges: DataFrame) -> DataFrame:
    initial_paths = edges.toDF("node", "root").select(
        "*", F.lit(1).cast("long").alias("depth")
    )
    paths = materialize(initial_paths.withColumn("done", F.lit(False)), "paths")
    join = choose_join(paths)
    pending_count = None
    while True:
        next_hops = paths.toDF("root", "next_root", "next_depth", "next_done")
        extended = join(paths.filter(~F.col("done")), next_hops, "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        paths = replace_materialized(
            paths, paths.filter("done").unionByName(extended), "paths"
        )
        prev_pending_count = pending_count
        pending_count = paths.filter(~F.col("done")).count()
        # Depths are contiguous, so if a pass resolves no node, the rest all lead to cycles.
        if pending_count in (0, prev_pending_count):
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges, labelling each component by its minimum node.

    Each pass attaches every node to its smallest neighbour and contracts the resulting trees. The
    number of nodes at least halves every two passes, regardless of graph diameter.
    """
    remaining = _normalize_edges(edges)
    nodes = remaining.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not remaining.isEmpty():
        paths = _resolve_roots(remaining.groupBy("high").agg(F.min("low")))
        roots = paths.select("node", "root")
        join = choose_join(roots)
        labels = replace_materialized(
            labels, _relabel_nodes(labels, roots, join, "component"), "components"
        )
        contracted = _normalize_edges(
            _relabel_nodes(remaining, roots, join, "low", "high")
        )
        release(remaining, paths)
        remaining = contracted
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    node_cols = edges.columns
    ordered = edges.select(
        F.least(*node_cols).alias("low"), F.greatest(*node_cols).alias("high")
    )
    return materialize(
        ordered.filter(F.col("low") != F.col("high")).distinct(), "edges"
    )


def _relabel_nodes(
    rows: DataFrame, mapping: DataFrame, join: Join, *columns: str
) -> DataFrame:
    """Replace node ids in the given columns using `mapping`, leaving unmapped nodes unchanged."""
    renamed = rows
    for column in columns:
        joined = join(renamed, mapping.toDF(column, "new_name"), column, "left")
        renamed = joined.withColumn(column, F.coalesce("new_name", column)).select(
            *rows.columns
        )
    return renamed


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Run PageRank over distinct (source, target) edges and return `node`, `in_links` and `rank`.

    Ranks sum to 1, and dangling nodes distribute their rank over all nodes. Iterates until every
    rank is provably within the relative `tolerance` of the exact solution.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    edges = materialize(edges.toDF("source", "target"), "links")
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == "source").alias("out_links"),
        F.count_if(F.col("end") == "target").alias("in_links"),
    )
    nodes = materialize(degrees, "nodes")
    adjacency = _build_adjacency_shards(edges, nodes)

    weight = F.col("weight")
    weights = nodes.withColumns({"weight": F.lit(1.0), "error": F.lit(float("inf"))})
    while True:
        stats = weights.agg(
            F.sum(weight).alias("total"),
            F.avg(
                F.when(F.col("out_links") > 0, (1 - damping) * weight).otherwise(weight)
            ).alias("base"),
            F.max("error").alias("error"),
        ).first()
        if stats.error is None or stats.error <= tolerance:
            return weights.select(
                "node", "in_links", (weight / (stats.total or 1.0)).alias("rank")
            )
        next_weights = _propagate_weights(
            weights, nodes, adjacency, stats.base, damping
        )
        weights = replace_materialized(weights, next_weights, "ranks")


def _shard_count() -> Column:
    return F.ceil(F.col("out_links") / LINKS_PER_SHARD)


def _build_adjacency_shards(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build (node, shard, targets) adjacency lists of up to about `LINKS_PER_SHARD` targets."""
    hubs = nodes.filter(_shard_count() > 1).select(
        "node", _shard_count().alias("shards")
    )
    with_shard_counts = join_lookup(
        edges.withColumnRenamed("source", "node"), hubs, "node", "left"
    )
    shard = F.pmod(F.xxhash64("target"), F.coalesce("shards", F.lit(1)))
    adjacency = with_shard_counts.groupBy("node", shard.alias("shard")).agg(
        F.collect_list("target").alias("targets")
    )
    return materialize(adjacency, "targets")


def _propagate_weights(
    weights: DataFrame,
    nodes: DataFrame,
    adjacency: DataFrame,
    base: float,
    damping: float,
) -> DataFrame:
    """Propagate weights along the edges for several steps, adding `base` to each node per step.

    `error` bounds the remaining relative error. The exact weights are the limit of propagating
    `base`, so if no weight changed by more than a fraction of `base` in the last step, no relative
    error exceeds that fraction. A high-weight node may also change by its weight divided by the
    maximum mean path length. Summing both cases and normalising gives four times that fraction.
    """
    max_mean_path = 32 / (1 - damping)
    for step in range(1, _STEPS_PER_PASS + 1):
        shares = weights.filter(F.col("out_links") > 0).select(
            "node",
            F.explode(F.sequence(F.lit(0), _shard_count() - 1)).alias("shard"),
            (damping * F.col("weight") / F.col("out_links")).alias("share"),
        )
        contributions = shares.join(adjacency, ["node", "shard"]).select(
            F.explode("targets").alias("node"), "share"
        )
        # Only the last step needs the old weights; reading them earlier would double the plan size.
        node_state = (
            weights
            if step == _STEPS_PER_PASS
            else nodes.withColumn("weight", F.lit(0.0))
        )
        new_weight = base + F.coalesce(F.sum("share"), F.lit(0.0))
        relative_change = F.abs(new_weight - F.max("weight")) / (
            base + new_weight / max_mean_path
        )
        weights = (
            node_state.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("out_links").alias("out_links"),
                F.max("in_links").alias("in_links"),
                new_weight.alias("weight"),
                (4 * relative_change).alias("error"),
            )
        )
    return weights
