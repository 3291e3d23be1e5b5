"""The five business marts.

Each mart aggregates the fact rows first. Sums are partially aggregated before the shuffle and
distinct counts are shuffled by the counted value, so no single task receives all rows for a month,
region or customer. Window functions run only on the aggregated data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lag

from tillhouse.functions.columns import so_far
from tillhouse.functions.dates import month_start, ship_delay
from tillhouse.functions.money import (
    growth_percent,
    desc_by_cents,
    percent,
    rounded_ratio,
    total,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import rfm
from tillhouse.warehouse.dimensions import CUSTOMER, PRODUCT
from tillhouse.warehouse.sales import Sales

TOP_PRODUCTS_LIMIT = 10


def compute_monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_start("order_date").alias("month")).agg(
        total().alias("total_sales"), countDistinct("order_id").alias("total_orders")
    )


def with_monthly_trend(monthly_totals: DataFrame) -> DataFrame:
    """Add the running total and the growth since the previous month with sales.

    The window is unpartitioned, but the input has only one row per calendar month.
    """
    month_window = Window.orderBy("month")
    trend = monthly_totals.withColumns(
        {
            "cumulative_sales": total("total_sales", so_far(month_window)),
            "previous": lag("total_sales").over(month_window),
        }
    )
    return trend.withColumn(
        "mom_growth_pct", growth_percent("total_sales", "previous")
    ).drop("previous")


def monthly_sales(sales: Sales) -> DataFrame:
    """Compute monthly sales and order counts, with a running total and month-over-month growth."""
    return with_monthly_trend(
        compute_monthly_totals(sales.lines("order_date", "order_id", "sales"))
    )


def region_category(sales: Sales) -> DataFrame:
    """Compute each category's totals, rank and sales share per region. Categories with equal sales share a rank."""
    category_totals = (
        sales.located_lines("region", "category", "order_id", "customer_key", "sales")
        .groupBy("region", "category")
        .agg(
            total().alias("total_sales"),
            countDistinct("order_id").alias("total_orders"),
            countDistinct("customer_key").alias("total_customers"),
        )
    )
    region_window = Window.partitionBy("region")
    rank = F.rank().over(region_window.orderBy(desc_by_cents("total_sales")))
    ranked = category_totals.withColumns(
        {
            "category_rank_in_region": rank.cast("bigint"),
            "region_sales": total("total_sales", region_window),
        }
    )
    share = percent("total_sales", "region_sales")
    return ranked.withColumn("pct_of_region_sales", share).drop("region_sales")


def top_products(sales: Sales, n: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top `n` products by sales in each category.

    Counting distinct orders shuffles every input line, so products are ranked by total sales
    first and orders are counted only for the top products.
    """
    sales = sales.for_rereading(*PRODUCT.columns, "order_id", "sales")
    lines = sales.lines(PRODUCT.key, "order_id", "sales")
    totals = lines.groupBy(PRODUCT.key).agg(total().alias("total_sales"))
    products = totals.join(
        sales.members(PRODUCT, PRODUCT.key, *PRODUCT.columns), PRODUCT.key
    )
    sort_order = [desc_by_cents("total_sales"), col("product_id")]
    top_sellers = materialize(
        top_n(products, ["category"], sort_order, n, "rank_in_category")
    )

    top_seller_lines = lookup_join(
        lines, top_sellers.select(PRODUCT.key), PRODUCT.key, "semi"
    )
    order_counts = top_seller_lines.groupBy(PRODUCT.key).agg(
        countDistinct("order_id").alias("total_orders")
    )
    return top_sellers.join(order_counts, PRODUCT.key).select(
        "category",
        "sub_category",
        "product_id",
        "product_name",
        "total_sales",
        "total_orders",
        "rank_in_category",
    )


def customer_summary(sales: Sales) -> DataFrame:
    """Compute each customer's RFM scores and segment to identify high-value and at-risk customers."""
    lines = sales.lines("customer_key", "order_id", "order_date", "sales")
    customers = sales.members(CUSTOMER, CUSTOMER.key, *CUSTOMER.columns)
    measures = customers.join(rfm.customer_measures(lines, CUSTOMER.key), CUSTOMER.key)
    return rfm.score_customers(measures.drop(CUSTOMER.key))


def shipping_performance(sales: Sales) -> DataFrame:
    """Compute shipping delay statistics and sales per ship mode and region.

    `total_orders` counts order lines, since the lines of an order can ship separately.
    """
    return (
        sales.located_lines("ship_mode", "region", "order_date", "ship_date", "sales")
        .withColumn("delay", ship_delay())
        .groupBy("ship_mode", "region")
        .agg(
            count("*").alias("total_orders"),
            rounded_ratio(F.sum("delay"), count("*")).alias("avg_ship_delay_days"),
            F.min("delay").alias("min_ship_delay_days"),
            F.max("delay").alias("max_ship_delay_days"),
            total().alias("total_sales"),
        )
    )


MARTS: dict[str, Callable[[Sales], DataFrame]] = {
    "mart_monthly_sales": monthly_sales,
    "mart_region_category": region_category,
    "mart_top_products": top_products,
    "mart_customer_summary": customer_summary,
    "mart_shipping_performance": shipping_performance,
}
