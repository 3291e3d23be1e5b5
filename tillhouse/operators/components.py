"""Connected components using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the minimum-rank node among itself and its neighbours, then
relabels the edges. The edge count never grows, and a new random ranking reduces the node count by a
constant factor, so even a long chain converges in O(log n) iterations. An iteration is one partial
aggregation and two lookup joins; adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from tillhouse.functions.columns import explode_records
from tillhouse.operators.joins import LookupPlan, lookup_join
from tillhouse.sources.scratch import materialize


def shared_key_edges(
    node_keys: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges connecting all nodes that share a key, from materialized (node, key) rows.

    Each node is linked to the minimum node for its key, so a shared key produces one edge per node.
    """
    key_stats = node_keys.groupBy(*keys).agg(
        F.min(node_col).alias("_least"), count("*").alias("_nodes")
    )
    hubs = materialize(key_stats.filter("_nodes > 1").drop("_nodes"))
    return lookup_join(node_keys, hubs, keys).select(node_col, "_least")


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's connected component label as `output_col`.

    `nodes` must be unique on `node_col`, and `edges` must have two node columns. The label is one
    of the nodes in the component.
    """
    labels = _component_labels(edges).toDF(node_col, output_col)
    return nodes.join(labels, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    src, dst = map(col, edges.columns)
    bidirectional_edges = explode_records(
        [{"node": src, "other": dst}, {"node": dst, "other": src}]
    )
    edges = materialize(edges.filter(src != dst).select(bidirectional_edges))

    iterations: list[tuple[DataFrame, LookupPlan]] = []
    plan = None
    while not edges.isEmpty():
        merge_targets = materialize(_find_merge_targets(edges, len(iterations)))
        # The node count only decreases, so skip the size check once the nodes can be broadcast.
        if plan is None or not plan.broadcasts:
            plan = LookupPlan.choose(edges, merge_targets, "node")
        iterations.append((merge_targets, plan))
        edges = materialize(_contract_edges(edges, merge_targets, plan))
    if not iterations:
        return edges

    labels, plan = iterations.pop()
    for merge_targets, previous_plan in reversed(iterations):
        merged = merge_targets.toDF("origin", "node")
        if not plan.broadcasts:
            labels = materialize(labels)
            plan = LookupPlan.choose(merged, labels, "node")
        labels = (
            plan.join(merged, labels, "left")
            .select("origin", coalesce("into", "node"))
            .toDF("node", "into")
        )
        plan = previous_plan
    return labels


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return the merge target (`into`) for each `node` that has an edge."""

    def rank_node(node_col: str) -> Column:
        # The first iteration ranks by node ID, which contracts nodes sharing a key in one pass.
        rank = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("into"))

    best_neighbours = edges.groupBy("node").agg(F.min(rank_node("other")).alias("best"))
    return best_neighbours.select(
        "node", least("best", rank_node("node"))["into"].alias("into")
    )


def _contract_edges(
    edges: DataFrame, merge_targets: DataFrame, plan: LookupPlan
) -> DataFrame:
    # Edges are stored in both directions, so the same join plan works for both endpoints.
    partly_relabelled = plan.join(edges, merge_targets).toDF("from", "node", "other")
    relabelled = plan.join(partly_relabelled, merge_targets).select(
        col("into").alias("node"), "other"
    )
    return relabelled.filter("node != other").distinct()
