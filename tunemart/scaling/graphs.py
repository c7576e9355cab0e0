"""Iterative graph algorithms.

Every iteration is checkpointed, so losing an executor requires recomputing only one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tunemart.frames import spread, union_by_name
from tunemart.functions.general import explode_rows, sum_or_zero
from tunemart.scaling.skew import skew_safe_join
from tunemart.sources.scratch import checkpoint, materialize

# Maximum number of nodes whose scores (16 bytes each) are broadcast instead of shuffled.
MAX_BROADCAST_NODES = 1_000_000
_MIN_EDGES_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node ID reachable from it.

    ``edges_df`` has the columns ``a`` and ``b``. The minimum node of each component is omitted
    from the output. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so even a long chain converges in a
    logarithmic number of iterations.
    """
    oriented_df = edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented_df = checkpoint(oriented_df.filter("high != low").distinct())
    while not _is_forest_of_stars(oriented_df):
        oriented_df = checkpoint(_small_star(checkpoint(_large_star(oriented_df))))
    return oriented_df.toDF("node", "component")


def page_rank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    ``edges_df`` has the columns ``source``, ``target`` and ``weight``. The score of a dangling
    node (one with no outgoing edges) is redistributed uniformly, so the scores always sum to 1.

    Edges are partitioned once and persisted; only scores are exchanged in each iteration. The
    scores of *hubs*, the nodes with the highest out-degree, are broadcast, so their edges can be
    partitioned by target and aggregated without a shuffle. The edges of the remaining low-degree
    nodes are partitioned by source.
    """
    edges_df = materialize(edges_df)
    weight = col("weight")
    endpoints = explode_rows(
        [
            {
                "node": col("target"),
                "weight_in": weight,
                "weight_out": 0,
                "successors": 0,
            },
            {
                "node": col("source"),
                "weight_in": 0,
                "weight_out": weight,
                "successors": 1,
            },
        ]
    )
    degree_aggs = (
        F.sum(name).alias(name) for name in ("weight_in", "weight_out", "successors")
    )
    nodes_df = materialize(edges_df.select(endpoints).groupBy("node").agg(*degree_aggs))
    num_nodes = nodes_df.count()
    hub_threshold = _compute_hub_degree_threshold(nodes_df)
    nodes_df = nodes_df.withColumn("is_hub", col("successors") > hub_threshold)
    scores_df = nodes_df.select(
        "node", "is_hub", lit(1 / max(num_nodes, 1)).alias("score")
    )

    num_tasks = edges_df.count() // _MIN_EDGES_PER_TASK + 1
    hub_edges_df, non_hub_edges_df = (
        df.persist() for df in _links(edges_df, nodes_df, num_tasks)
    )
    damped_sum = damping * sum_or_zero(col("share") * col("score"))
    try:
        for _ in range(iterations if num_nodes else 0):
            source_scores_df = scores_df.toDF("source", "from_hub", "score")
            hub_contribs_df = hub_edges_df.join(
                broadcast(source_scores_df.filter("from_hub")), "source", "left"
            )
            is_hub = bool_or("is_hub").alias("is_hub")
            received_df = hub_contribs_df.groupBy("node").agg(
                is_hub, damped_sum.alias("received")
            )
            if hub_threshold:
                non_hub_contribs_df = non_hub_edges_df.join(
                    source_scores_df.filter("NOT from_hub").hint("shuffle_hash"),
                    "source",
                )
                non_hub_totals_df = (
                    non_hub_contribs_df.groupBy("node")
                    .agg(damped_sum.alias("sent"))
                    .hint("shuffle_hash")
                )
                total_expr = "received + coalesce(sent, 0) AS received"
                received_df = received_df.join(
                    non_hub_totals_df, "node", "left"
                ).selectExpr("node", "is_hub", total_expr)
            received_df = checkpoint(received_df)
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = (1 - received_df.agg(F.sum("received")).scalar()) / num_nodes
            scores_df = received_df.select(
                "node", "is_hub", (col("received") + base_score).alias("score")
            )
    finally:
        hub_edges_df.unpersist()
        non_hub_edges_df.unpersist()
    return nodes_df.join(scores_df, "node").select(
        "node", "weight_in", "weight_out", "score"
    )


def _compute_hub_degree_threshold(nodes_df: DataFrame) -> int:
    """Return the smallest out-degree that at most ``MAX_BROADCAST_NODES`` nodes exceed."""
    # N edges yield fewer than sqrt(2N) distinct out-degrees, so the histogram is safe to collect.
    cumulative_count = 0
    for out_degree, count in sorted(
        nodes_df.groupBy("successors").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > MAX_BROADCAST_NODES:
            return out_degree
    return 0


def _links(
    edges_df: DataFrame, nodes_df: DataFrame, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hub edges partitioned by target and the non-hub edges partitioned by source.

    Each edge carries its ``share`` of the source's total outgoing weight. The hub edges include a
    placeholder row for every node, which keeps it in the aggregation and carries ``is_hub``.
    """
    sources_df = nodes_df.withColumnRenamed("node", "source")
    hubs_df = broadcast(sources_df.filter("is_hub").select("source", "weight_out"))
    non_hubs_df = sources_df.filter("NOT is_hub").hint("shuffle_hash")
    edge_exprs = ("source", "target AS node", "weight / weight_out AS share")
    hub_edges_df = union_by_name(
        edges_df.join(hubs_df, "source").selectExpr(*edge_exprs),
        nodes_df.select("node", "is_hub"),
    )
    non_hub_edges_df = spread(
        edges_df.join(hubs_df, "source", "left_anti"), "source", tasks_worth=num_tasks
    )
    return spread(hub_edges_df, "node", tasks_worth=num_tasks), non_hub_edges_df.join(
        non_hubs_df, "source"
    ).selectExpr(*edge_exprs)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each edge's ``high`` node to the minimum of ``low`` and its neighbours."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = skew_safe_join(edges_df, min_neighbours_df, "low", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        skew_safe_join(edges_df, min_neighbours_df, "high")
        .select(node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node that is the ``high`` endpoint of an edge has no other edge."""
    endpoints = explode_rows(
        {"node": col(name), "is_high": name == "high"} for name in ("high", "low")
    )
    is_unconverged = expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    return (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("tangled")
        .isEmpty()
    )
