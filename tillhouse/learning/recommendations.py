"""Product recommendations based on the purchases of customers with similar preferences.

Preference clusters (the `taste` column) are fitted by label propagation on the customer-product graph.
Each product starts in its own cluster. Customers are assigned to the cluster with the highest weight across
their products, and products to the cluster whose customers score them highest. Each iteration uses all
purchases and generates no pairs, so the cost scales with the number of purchases regardless of customer skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import union_all
from tillhouse.operators.joins import LookupPlan, lookup_join
from tillhouse.operators.ordering import (
    first_per_key,
    number_rows,
    with_running_aggregates,
    top_n,
)
from tillhouse.sources.scratch import materialize

NUM_ITERATIONS = 4
# Weights are fixed-point integers at this scale, so that their sums do not depend on row order.
FIXED_POINT_SCALE = 1_000_000
# Candidate sources, in order of precedence.
OWNED, OF_TASTE, BEST_SELLER = range(3)


def recommend_products(lines: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Return the top `n` unpurchased products for each customer as of the cutoff date, best first."""
    purchases = (
        lines.filter(col("order_date") <= cutoff)
        .select("customer_id", "product_id", "order_date")
        .dropna()
    )
    purchase_days = countDistinct("order_date").alias("days")
    history = materialize(
        purchases.groupBy("customer_id", "product_id").agg(purchase_days)
    )
    # Products are keyed by popularity rank, which also serves as the tie-breaker throughout.
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("buyers"))
    ranked_products = number_rows(
        buyer_counts, [desc("buyers"), col("product_id")], "product"
    )
    product_index = ranked_products.drop("buyers")
    interactions = lookup_join(history, product_index, "product_id").drop("product_id")
    interactions = materialize(
        with_running_aggregates(
            interactions, ["customer_id"], [col("product")], totals={"all_days": "days"}
        )
    )

    customer_clusters, product_scores = _fit_preference_clusters(
        interactions, ranked_products
    )
    recommendations = materialize(
        _get_top_unpurchased(
            interactions, customer_clusters, product_scores, ranked_products.count(), n
        )
    )
    return lookup_join(recommendations, product_index, "product").drop("product")


def _fit_preference_clusters(
    interactions: DataFrame, ranked_products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's cluster (`taste`) and each product's score (`favour`) in every cluster that buys it.

    A product's label is weighted by `clarity`, its cluster's share of the product's total score. The weight
    is negligible unless the purchase is `confirmed` by another customer in that cluster.
    """
    product_clusters = ranked_products.selectExpr(
        "product",
        "product as taste",
        f"(buyers - 1) * {FIXED_POINT_SCALE} div buyers as clarity",
    )
    product_plan = LookupPlan.choose(interactions, product_clusters, "product")
    customer_plan = None
    # Square-root normalisation keeps heavy buyers from dominating the scores.
    purchase_weight = floor(FIXED_POINT_SCALE * col("days") / sqrt("all_days"))
    for _ in range(NUM_ITERATIONS):
        affinity = F.sum(col("days") * col("clarity")).alias("pull")
        affinities = (
            product_plan.join(interactions, product_clusters)
            .groupBy("customer_id", "taste")
            .agg(affinity)
        )
        customer_clusters = materialize(
            first_per_key(
                affinities, ["customer_id"], [desc("pull"), col("taste")]
            ).drop("pull")
        )

        customer_plan = customer_plan or LookupPlan.choose(
            interactions, customer_clusters, "customer_id"
        )
        cluster_purchases = customer_plan.join(interactions, customer_clusters).groupBy(
            "taste", "product"
        )
        product_scores = materialize(
            cluster_purchases.agg(
                (count("*") > 1).alias("confirmed"),
                F.sum(purchase_weight).alias("favour"),
            )
        )
        product_clusters = (
            product_scores.groupBy("product")
            .agg(
                F.max(struct("confirmed", "favour", "taste")).alias("best"),
                F.sum("favour").alias("all"),
            )
            .selectExpr(
                "product",
                "best.taste",
                f"if(best.confirmed, ceil(best.favour / all * {FIXED_POINT_SCALE}), 1) as clarity",
            )
        )
    return customer_clusters, product_scores


def _get_top_unpurchased(
    interactions: DataFrame,
    customer_clusters: DataFrame,
    product_scores: DataFrame,
    num_products: int,
    n: int,
) -> DataFrame:
    """Return each customer's top `n` unpurchased products from their cluster's ranking, falling back to best sellers.

    For a customer who has purchased `k` products, only the top `k + n` of either ranking are needed.
    """
    position = col("position")
    rank = explode(
        sequence(when(position == 1, 1).otherwise(position + n), position + n)
    )
    candidate_ranks = interactions.select("customer_id", rank.alias("place"))
    order_by = [desc("confirmed"), desc("favour"), col("product")]
    cluster_rankings = materialize(
        with_running_aggregates(
            product_scores, ["taste"], order_by, position="place"
        ).select("taste", "place", "product")
    )

    sources = {
        OWNED: interactions.select("customer_id", "product"),
        OF_TASTE: lookup_join(
            materialize(lookup_join(candidate_ranks, customer_clusters, "customer_id")),
            cluster_rankings,
            ["taste", "place"],
        ),
        BEST_SELLER: candidate_ranks.filter(col("place") <= num_products).withColumn(
            "product", col("place")
        ),
    }
    all_candidates = union_all(
        df.withColumn("source", lit(source)) for source, df in sources.items()
    )
    precedence = col("source") * lit(num_products + 1).cast("bigint") + zeroifnull(
        "place"
    )
    candidates = all_candidates.groupBy("customer_id", "product").agg(
        F.min(precedence).alias("precedence")
    )
    return top_n(
        candidates.filter("precedence > 0"), ["customer_id"], [col("precedence")], n
    ).drop("precedence")
