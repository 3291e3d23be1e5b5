"""Dashboard panels. Fact rows are filtered by the selection before aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc, row_number

from tillhouse.functions.columns import ascending, so_far, union_all
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import desc_by_cents, ratio, total
from tillhouse.operators.ordering import top_n
from tillhouse.reports.selection import Selection
from tillhouse.warehouse.dimensions import LOCATION, PRODUCT
from tillhouse.warehouse.marts import TOP_PRODUCTS_LIMIT
from tillhouse.warehouse.sales import Sales


def filter_options(sales: Sales) -> DataFrame:
    """Return the filter options: the fact table's order date range and the ordered dimension values."""
    date_bounds = sales.lines("order_date").agg(
        F.min("order_date").cast("string").alias("min_order_date"),
        F.max("order_date").cast("string").alias("max_order_date"),
    )
    sources = [
        date_bounds,
        sales.members(LOCATION, "region"),
        sales.members(PRODUCT, "category"),
    ]
    options = union_all(
        source.unpivot([], None, "filter_option", "value") for source in sources
    ).distinct()
    position = row_number().over(
        Window.partitionBy("filter_option").orderBy(*ascending("value"))
    )
    return options.select(
        "filter_option", position.cast("bigint").alias("position"), "value"
    )


def kpis(sales: Sales, selection: Selection) -> DataFrame:
    """Return one row with total sales, exact distinct order and customer counts, and average order value."""
    metrics_df = selection.lines(sales, "order_id", "customer_key", "sales").agg(
        total().alias("total_sales"),
        countDistinct("order_id").alias("total_orders"),
        countDistinct("customer_key").alias("total_customers"),
    )
    return with_avg_order_value(metrics_df)


def monthly_trend(sales: Sales, selection: Selection) -> DataFrame:
    """Return monthly sales with a running total from the selection's start date."""
    return compute_monthly_trend(selection.lines(sales, "order_date", "sales"))


def region_category(sales: Sales, selection: Selection) -> DataFrame:
    return compute_region_category_sales(selection.lines(sales, "sales")).orderBy(
        "region", "category"
    )


def top_products(sales: Sales, selection: Selection) -> DataFrame:
    """Return the top products by sales. Products with the same name and category are aggregated together."""
    by_product = selection.lines(sales, "product_name", "sales").groupBy(
        "product_name", "category"
    )
    return rank_top_products(by_product.agg(total().alias("total_sales")))


def segment_counts(customer_summary: DataFrame) -> DataFrame:
    """Count the customers in each segment of the customer mart."""
    by_segment = customer_summary.groupBy(col("customer_segment").alias("segment"))
    return by_segment.agg(count("*").alias("clients")).orderBy(
        desc("clients"), "segment"
    )


def customers_by_spend(customer_summary: DataFrame) -> DataFrame:
    """Sort the customer mart by spend in descending order."""
    return customer_summary.orderBy(*spend_sort_order())


def spend_sort_order() -> list[Column]:
    return [desc_by_cents("monetary"), col("customer_id")]


def shipping_by_delay(shipping_performance: DataFrame) -> DataFrame:
    """Rank the shipping mart's rows (one per ship mode and region) by ascending average delay."""
    position = row_number().over(
        Window.orderBy("avg_ship_delay_days", "ship_mode", "region")
    )
    return shipping_performance.select(position.cast("bigint").alias("position"), "*")


def with_avg_order_value(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn(
        "avg_order_value", ratio("total_sales", "total_orders")
    )


def compute_monthly_trend(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    monthly_sales = lines.groupBy(*per, month_start("order_date").alias("month")).agg(
        total().alias("total_sales")
    )
    month_window = Window.partitionBy(*per).orderBy("month")
    return monthly_sales.withColumn(
        "cumulative_sales", total("total_sales", so_far(month_window))
    )


def compute_region_category_sales(
    lines: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    return lines.groupBy(*per, "region", "category").agg(total().alias("total_sales"))


def rank_top_products(product_sales: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    top_df = top_n(
        product_sales,
        per,
        [desc_by_cents("total_sales"), *ascending("product_name", "category")],
        TOP_PRODUCTS_LIMIT,
    )
    return top_df.select(*per, "position", "product_name", "category", "total_sales")
