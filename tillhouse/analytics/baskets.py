"""Market basket analysis.

Generating product pairs is quadratic in order size, so pairs are enumerated only for small orders. For
larger (bulk) orders, products that appear in exactly the same orders form an equivalence class, and the
classes are compared using bitmaps of 64 orders each. All orders are included and all counts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.columns import (
    explode_set_bits,
    explode_records,
    single_bit_mask,
    union_all,
)
from tillhouse.operators.joins import LookupPlan, join_many, lookup_join
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.similarity import expand_to_member_pairs
from tillhouse.sources.scratch import materialize

# Orders with more lines than this are bulk orders. This affects the counting strategy, not the results.
BULK_ORDER_THRESHOLD = 500


@dataclass(frozen=True)
class Baskets:
    """Materialized tables that represent each order as a set of products."""

    # One row per `product_id`, with an order-preserving surrogate key (`product`) and order count (`orders`).
    products: DataFrame
    # One row per order and `product`, with the product's `orders` count. Small orders are keyed by `basket`,
    # bulk orders by `bulk`. For small orders, `size` is the number of distinct products.
    items: DataFrame
    orders: int
    bulk_orders: int

    @classmethod
    def of(cls, lines_df: DataFrame, bulk_size: int = BULK_ORDER_THRESHOLD) -> Baskets:
        """Build baskets from materialized lines. Only orders of up to `bulk_size` lines are collected into arrays."""
        lines_df = lines_df.select("order_id", "product_id").dropna()
        bulk_item_dfs = []
        bulk_ids_df = materialize(
            lines_df.groupBy("order_id")
            .count()
            .filter(col("count") > bulk_size)
            .drop("count")
        )
        if bulk_order_count := bulk_ids_df.count():
            bulk_ids_df = number_rows(bulk_ids_df, [col("order_id")], "bulk")
            plan = LookupPlan.choose(lines_df, bulk_ids_df, "order_id")
            bulk_item_dfs.append(
                materialize(
                    plan.join(lines_df, bulk_ids_df)
                    .select("bulk", "product_id")
                    .distinct()
                )
            )
            lines_df = plan.join(lines_df, bulk_ids_df, "anti")

        small_orders_df = lines_df.groupBy("order_id").agg(
            collect_set("product_id").alias("ids")
        )
        small_orders_df = materialize(
            small_orders_df.select(monotonically_increasing_id().alias("basket"), "ids")
        )
        exploded_df = small_orders_df.selectExpr(
            "basket", "size(ids) as size", "ids"
        ).withColumn("product_id", explode("ids"))
        items_df = union_all(
            [
                exploded_df.selectExpr(
                    "basket", "size", "bigint(null) as bulk", "product_id"
                ),
                *bulk_item_dfs,
            ]
        )
        products_df = items_df.groupBy("product_id").agg(count("*").alias("orders"))
        products_df = number_rows(products_df, [col("product_id")], "product")
        items_df = materialize(
            lookup_join(items_df, products_df, "product_id").drop("product_id")
        )
        return cls(
            products_df,
            items_df,
            small_orders_df.count() + bulk_order_count,
            bulk_order_count,
        )

    def small_pairs(self, min_orders: int = 1) -> DataFrame:
        """Count the small orders (`pair_orders`) that contain each pair `product_a` < `product_b`.

        Products with fewer than `min_orders` orders in total are pruned before pairs are generated.
        """
        items_df = self.items.filter(
            isnotnull("basket") & (col("orders") >= min_orders)
        )
        baskets_df = items_df.groupBy("basket").agg(
            sort_array(collect_list("product")).alias("products")
        )
        exploded_df = baskets_df.select(
            "products", posexplode("products").alias("place", "product_a")
        )
        remaining_products = F.slice("products", col("place") + 2, size("products"))
        pairs_df = exploded_df.select(
            "product_a", explode(remaining_products).alias("product_b")
        )
        return pairs_df.groupBy("product_a", "product_b").agg(
            count("*").alias("pair_orders")
        )

    def described(self, pairs_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join both sides of each pair to a materialized `product` lookup, suffixing its columns with `_a` and `_b`."""
        plan = LookupPlan.choose(self.items, lookup_df, "product")
        for side in "ab":
            pairs_df = plan.join(
                pairs_df.withColumnRenamed(f"product_{side}", "product"),
                lookup_df,
                "left",
            )
            pairs_df = pairs_df.withColumnsRenamed(
                {name: f"{name}_{side}" for name in lookup_df.columns}
            )
        return pairs_df


@dataclass(frozen=True)
class BulkEquivalenceClasses:
    """Classes of products that appear in the same bulk orders. The class ID (`set`) is the lowest product key."""

    # Maps each `product` that appears in a bulk order to its class ID (`set`).
    members: DataFrame
    # Co-occurring classes `set_a` <= `set_b`, with the number of bulk orders they have in common (`shared`).
    meetings: DataFrame

    @classmethod
    def of(cls, baskets: Baskets, min_orders: int = 1) -> BulkEquivalenceClasses:
        items_df = baskets.items.filter(
            isnotnull("bulk") & (col("orders") >= min_orders)
        )
        # A 128-bit fingerprint identifies a set of orders regardless of its size.
        fingerprint = struct(
            *[bit_xor(xxhash64(lit(seed), "bulk")) for seed in range(2)]
        )
        fingerprints_df = materialize(
            items_df.groupBy("product").agg(fingerprint.alias("name"))
        )
        classes_df = materialize(
            fingerprints_df.groupBy("name").agg(F.min("product").alias("set"))
        )

        bitmaps_df = materialize(
            items_df.join(classes_df, col("product") == col("set"))
            .groupBy("set", (col("bulk") - col("bulk") % 64).alias("first"))
            .agg(bit_or(single_bit_mask(col("bulk") % 64)).alias("bits"))
            .withColumn("bit", explode_set_bits("bits"))
            .selectExpr("set", "bits", "first + bit as bulk")
        )
        joined_df = join_many(
            bitmaps_df.toDF("set_a", "bits_a", "bulk"),
            bitmaps_df.toDF("set_b", "bits_b", "bulk"),
            "bulk",
        )
        shared_bits = col("bits_a").bitwiseAND(col("bits_b"))
        # The join emits one row per shared order. Keep only the first per 64-order bitmap to avoid double counting.
        is_first_shared = (
            shared_bits.bitwiseAND(expr("~shiftleft(-1L, int(bulk % 64))")) == 0
        )
        grouped_pairs = joined_df.filter(
            is_first_shared & (col("set_a") <= col("set_b"))
        ).groupBy("set_a", "set_b")
        return cls(
            materialize(lookup_join(fingerprints_df, classes_df, "name").drop("name")),
            materialize(
                grouped_pairs.agg(F.sum(bit_count(shared_bits)).alias("shared"))
            ),
        )

    def with_shared(self, baskets: Baskets, pairs_df: DataFrame) -> DataFrame:
        """Add a `shared` column with the number of bulk orders that contain both products of each pair."""
        class_ids = sort_array(array("set_a", "set_b"))
        keyed_df = materialize(
            baskets.described(pairs_df, self.members).withColumns(
                {"set_a": class_ids[0], "set_b": class_ids[1]}
            )
        )
        return lookup_join(keyed_df, self.meetings, ["set_a", "set_b"], "left").fillna(
            0, ["shared"]
        )


def compute_pair_affinity(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least `min_orders` orders."""
    pair_orders, orders_a, orders_b = map(col, ("pair_orders", "orders_a", "orders_b"))
    pairs_df = baskets.small_pairs(min_orders)
    if baskets.bulk_orders:
        classes = BulkEquivalenceClasses.of(baskets, min_orders)
        # These pairs reach `min_orders` from bulk orders alone, so all of them appear in the result.
        bulk_pairs_df = expand_to_member_pairs(
            classes.meetings.filter(col("shared") >= min_orders), classes.members
        )
        pair_totals_df = classes.with_shared(baskets, pairs_df).selectExpr(
            "product_a", "product_b", "pair_orders + shared"
        )
        combined_df = bulk_pairs_df.union(pair_totals_df).toDF(*pairs_df.columns)
        pairs_df = combined_df.groupBy("product_a", "product_b").agg(
            F.max(pair_orders).alias("pair_orders")
        )

    return baskets.described(
        pairs_df.filter(pair_orders >= min_orders), baskets.products
    ).select(
        col("product_id_a").alias("product_a"),
        col("product_id_b").alias("product_b"),
        pair_orders,
        orders_a,
        orders_b,
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders / orders_a * baskets.orders / orders_b).alias("lift"),
    )


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return the exact number of distinct co-purchased products (`neighbours`) for each `product` that has any."""
    pairs_df = baskets.small_pairs()
    bulk_degree_dfs = []
    if baskets.bulk_orders:
        classes = BulkEquivalenceClasses.of(baskets)
        pairs_df = classes.with_shared(baskets, pairs_df).filter("shared = 0")
        class_sizes_df = materialize(
            classes.members.groupBy(col("set").alias("other")).count()
        )
        symmetric_edges = explode_records(
            {"set": col(f"set_{a}"), "other": col(f"set_{b}")} for a, b in ("ab", "ba")
        )
        adjacent_sizes_df = lookup_join(
            classes.meetings.filter("set_a < set_b").select(symmetric_edges),
            class_sizes_df,
            "other",
        ).drop("other")
        degrees_df = (
            adjacent_sizes_df.union(class_sizes_df)
            .groupBy("set")
            .agg((F.sum("count") - 1).alias("n"))
        )
        bulk_degree_dfs.append(
            lookup_join(classes.members, materialize(degrees_df), "set").select(
                "product", "n"
            )
        )
    endpoints_df = pairs_df.select(
        explode(array("product_a", "product_b")).alias("product"), lit(1).alias("n")
    )
    return (
        union_all([endpoints_df, *bulk_degree_dfs])
        .groupBy("product")
        .agg(F.sum("n").alias("neighbours"))
    )


def find_frequent_itemsets(
    lines_df: DataFrame,
    item_col: str,
    min_support: Fraction = Fraction(1, 1000),
    min_orders: int = 5,
) -> DataFrame:
    """Return the itemsets that meet `min_support` and `min_orders`, as `members`, `orders` and `support`.

    Intended for a low-cardinality `item_col`, such as sub-category; values are deduplicated per order.
    FP-growth finds the itemsets without enumerating the subsets of any basket.
    """
    baskets_df = (
        lines_df.select("order_id", item_col)
        .dropna()
        .groupBy("order_id")
        .agg(collect_set(item_col).alias("items"))
    )
    baskets_df = materialize(baskets_df.select("items"))
    basket_count = max(baskets_df.count(), 1)
    min_count = max(ceil(min_support * basket_count), min_orders)
    # FP-growth rounds minSupport * basket_count up, so subtracting 0.5 gives a threshold of exactly `min_count`.
    itemsets_df = (
        FPGrowth(minSupport=min((min_count - 0.5) / basket_count, 1.0))
        .fit(baskets_df)
        .freqItemsets
    )
    return itemsets_df.filter(col("freq") >= min_count).select(
        sort_array("items").alias("members"),
        col("freq").alias("orders"),
        (col("freq") / basket_count).alias("support"),
    )
