"""PageRank on the product co-purchase graph.

Short orders produce few edges, which are materialized once as adjacency lists for message passing.
Edges for longer orders are never built. Instead, each product receives the sum of the order's messages
minus its own contribution, which takes a single pass over the order items.

The graph is undirected, so with x = score / weight the PageRank equations form the symmetric
system (W - damping * A) x = 1 - damping. The conjugate gradient method solves it in about a dozen
iterations, whereas power iteration can take a hundred to converge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillhouse.analytics.baskets import Baskets, count_neighbours
from tillhouse.functions.columns import union_all
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import LookupPlan
from tillhouse.sources.scratch import materialize

DAMPING = 0.85
TOLERANCE = 1e-8
MAX_PASSES = 200
# Maximum number of products in a short order. This affects the aggregation strategy, not the results.
SHORT_SIZE = 16
# Each product's adjacency list is split into chunks that cover roughly this many orders.
ORDERS_PER_LIST = 1_024


def compute_copurchase_pagerank(
    baskets: Baskets, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each connected product's `neighbours` count and PageRank `score` (relative error below `tolerance`)."""
    product_keys_df = baskets.products.select("product_id", "product")
    jobs = {
        "neighbours": lambda: materialize(count_neighbours(baskets)),
        "scores": lambda: _compute_scores(baskets, damping, tolerance),
    }
    neighbours_df, scores_df = run_concurrently(
        product_keys_df.sparkSession, jobs
    ).values()
    return (
        product_keys_df.join(neighbours_df, "product")
        .join(scores_df, "product")
        .drop("product")
    )


def _build_adjacency_lists(items_df: DataFrame) -> DataFrame:
    """Build adjacency lists (`others`) per `product` from short orders, listing a neighbour once per shared order."""
    basket_products = collect_list("product").over(Window.partitionBy("basket"))
    salt = pmod(xxhash64("basket"), ceil(col("orders") / ORDERS_PER_LIST))
    short_items_df = items_df.filter(col("size").between(2, SHORT_SIZE))
    neighbours_df = short_items_df.select(
        "product",
        salt.alias("part"),
        array_remove(basket_products, col("product")).alias("others"),
    )
    grouped = neighbours_df.repartition("product", "part").groupBy("product", "part")
    return grouped.agg(flatten(collect_list("others")).alias("others")).drop("part")


def _compute_scores(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    items_df = baskets.items
    ones_df = baskets.products.select("product", lit(1.0).alias("sent"))
    product_lookup = LookupPlan.choose(items_df, ones_df, "product")

    adjacency_df = materialize(_build_adjacency_lists(items_df))
    parallelism = items_df.sparkSession.sparkContext.defaultParallelism

    # Longer non-bulk orders use a window sum. Bulk orders use partial aggregation, with the totals joined back.
    basket_window = Window.partitionBy("basket")
    long_items_df = materialize(
        items_df.filter(col("size") > SHORT_SIZE).select("basket", "product")
    )
    has_long_orders = not long_items_df.isEmpty()
    bulk_items_df = items_df.filter(isnotnull("bulk")).select("bulk", "product")
    order_lookup = (
        LookupPlan.choose(bulk_items_df, bulk_items_df.groupBy("bulk").count(), "bulk")
        if baskets.bulk_orders
        else None
    )

    def aggregate_messages(vertices_df: DataFrame) -> DataFrame:
        """Add a `received` column: the sum of the neighbours' `sent` values, weighted by shared order count."""
        messages_df = vertices_df.select("product", "sent")
        # Each task shuffles one partial sum per product, so cap the task count at the available parallelism.
        outgoing_df = product_lookup.join(adjacency_df, messages_df).coalesce(
            parallelism
        )
        order_total_dfs = (
            [
                product_lookup.join(long_items_df, messages_df).withColumn(
                    "all", F.sum("sent").over(basket_window)
                )
            ]
            if has_long_orders
            else []
        )
        if order_lookup:
            bulk_messages_df = product_lookup.join(bulk_items_df, messages_df)
            order_total_dfs.append(
                order_lookup.join(
                    bulk_messages_df,
                    bulk_messages_df.groupBy("bulk").agg(F.sum("sent").alias("all")),
                )
            )
        received_dfs = [
            df.selectExpr("product", "all - sent as received") for df in order_total_dfs
        ]
        combined_df = union_all(
            [
                vertices_df,
                *received_dfs,
                outgoing_df.selectExpr(
                    "explode(others) as product", "sent as received"
                ),
            ]
        )
        return combined_df.groupBy("product").agg(
            *[F.sum(name).alias(name) for name in combined_df.columns[1:]]
        )

    weights_df = materialize(
        aggregate_messages(ones_df)
        .selectExpr("product", "received as weight")
        .filter("weight > 0")
    )
    return _solve_conjugate_gradient(weights_df, aggregate_messages, damping, tolerance)


def _solve_conjugate_gradient(
    weights_df: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the scores with Chronopoulos-Gear conjugate gradient, which needs one global reduction per iteration."""
    x, residual, preconditioned_residual, direction, direction_matvec = map(
        col, ("x", "residual", "sent", "direction", "effect")
    )
    # Initial scores are proportional to the weights, which removes the error in the slowest-converging component.
    vertex_count, initial_x = weights_df.agg(
        count("*"), zeroifnull(1 / avg("weight"))
    ).first()
    state_df = weights_df.withColumns(
        {
            "x": lit(initial_x),
            "residual": (1 - damping) * (1 - initial_x * col("weight")),
            "direction": lit(0.0),
            "effect": lit(0.0),
        }
    )
    preconditioned_matvec = residual - damping * col("received")
    previous_gamma, alpha = float("inf"), 1.0

    for _ in range(MAX_PASSES):
        state_df = materialize(
            aggregate_messages(state_df.withColumn("sent", residual / col("weight")))
        )
        gamma, delta, max_residual = state_df.agg(
            F.sum(residual * preconditioned_residual),
            F.sum(preconditioned_matvec * preconditioned_residual),
            F.max(F.abs(residual)),
        ).first()
        # The relative error of every score is bounded by max_residual / (1 - damping).
        if max_residual is None or max_residual <= tolerance * (1 - damping):
            return state_df.select(
                "product", (x * col("weight") / vertex_count).alias("score")
            )
        beta = gamma / previous_gamma
        previous_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        state_df = (
            state_df.withColumns(
                {
                    "direction": preconditioned_residual + beta * direction,
                    "effect": preconditioned_matvec + beta * direction_matvec,
                }
            )
            .withColumns(
                {
                    "x": x + alpha * direction,
                    "residual": residual - alpha * direction_matvec,
                }
            )
            .drop("sent", "received")
        )
    raise RuntimeError(f"The scores did not settle in {MAX_PASSES} passes.")
