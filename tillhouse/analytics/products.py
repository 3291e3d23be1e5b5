"""Product rankings: ABC classification and monthly top sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, coalesce, col, count, lit, struct, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import desc_by_cents, to_micros, total, to_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates, top_n
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import PRODUCT
from tillhouse.warehouse.marts import TOP_PRODUCTS_LIMIT
from tillhouse.warehouse.sales import Sales


def assign_abc_classes(
    sales: Sales, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales, highest first, and add their cumulative share and ABC class.

    A product is in class A if higher-ranked products account for less than `a_percent` of sales, in B
    if they account for less than `b_percent`, and otherwise in C.
    """
    product_sales_df = (
        sales.lines("product_id", "sales")
        .groupBy("product_id")
        .agg(total().alias("total_sales"))
        .filter(to_cents("total_sales") > 0)
        .withColumn("own", to_micros("total_sales").cast("decimal(28, 0)"))
    )
    order_by = [desc_by_cents("total_sales"), col("product_id")]
    ranked_df = with_running_aggregates(
        product_sales_df,
        [],
        order_by,
        position="sales_rank",
        sums={"through": "own"},
        totals={"all": "own"},
    )

    def is_preceding_share_below(percent: int) -> Column:
        return (col("through") - col("own")) * 100 < col("all") * percent

    abc_class = (
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "total_sales",
        "sales_rank",
        (col("through").cast("double") / col("all")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def get_monthly_top_products(sales: Sales, n: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top `n` products per month and category with their prior-month rank, which may exceed `n`.

    To avoid ranking entire categories, the previous rank is computed by counting the products that
    sort at or before the top product in the prior month.
    """
    monthly_sales_df = materialize(
        sales.lines("order_date", "product_key", "sales")
        .groupBy(month_start("order_date").alias("month"), "product_key")
        .agg(total().alias("total_sales"))
        .join(
            sales.members(PRODUCT, "product_key", "product_id", "category"),
            "product_key",
        )
        .select("month", "product_id", "category", "total_sales")
    )
    negated_sales = coalesce(-to_cents("total_sales"), lit(float("inf")))
    sort_keys_df = monthly_sales_df.withColumn(
        "standing", struct(negated_sales.alias("shortfall"), "product_id")
    )
    top_products_df = materialize(
        top_n(
            sort_keys_df,
            ["month", "category"],
            [col("standing")],
            n,
            "rank_in_category",
        )
    )

    prior_month_keys_df = top_products_df.select(
        add_months("month", -1).alias("month"), "product_id"
    )
    thresholds_df = materialize(
        sort_keys_df.join(prior_month_keys_df, ["month", "product_id"], "semi").select(
            "month", "category", col("standing").alias("mark")
        )
    )
    previous_ranks_df = (
        lookup_join(
            sort_keys_df, thresholds_df, ["month", "category"], null_safe=["category"]
        )
        .filter("standing <= mark")
        .groupBy(
            add_months("month", 1).alias("month"),
            col("mark.product_id").alias("product_id"),
        )
        .agg(count("*").alias("previous_rank"))
    )
    return top_products_df.drop("standing").join(
        previous_ranks_df, ["month", "product_id"], "left"
    )
