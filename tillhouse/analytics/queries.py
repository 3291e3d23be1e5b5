"""Analytics jobs that run against a data directory.

Jobs that depend only on distinct customers, orders, products and dates read the raw export.
Duplicate rows cannot affect their results, so they skip the staging shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tillhouse.analytics import (
    baskets,
    centrality,
    cube,
    customers,
    loyalty,
    products,
    shipping,
    trends,
)
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_order_lines
from tillhouse.warehouse.sales import read_sales
from tillhouse.warehouse.staging import read_staged_lines


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales and year-over-year growth per region, category and month."""
    return trends.compute_category_growth(read_sales(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per state with 7-day and 28-day moving averages."""
    return trends.compute_moving_averages(read_sales(spark, data_dir))


def weekly_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, weekend sales, orders and customers per ISO week and customer segment."""
    return trends.aggregate_weekly_by_segment(read_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales and exact counts for all combinations of year, region, category and segment."""
    with scratch_scope(spark):
        cube_df = cube.build_cube(read_sales(spark, data_dir))
        return Warehouse.for_job(spark, "tables").replace("sales_cube", cube_df)


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's segment history with validity dates (SCD Type 2)."""
    history_df = customers.build_segment_history(
        read_staged_lines(spark, data_dir, through="segment")
    )
    return Warehouse.for_job(spark, "tables").replace(
        "customer_segment_history", history_df
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(read_order_lines(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    return customers.build_order_sequence(read_sales(spark, data_dir))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, since: date = date(2023, 12, 31)
) -> DataFrame:
    """Count customer transitions between RFM (recency, frequency, monetary) segments."""
    return customers.compute_segment_migration(read_sales(spark, data_dir), since)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new customers and those active in the trailing 30, 90 and 365 days."""
    return customers.count_rolling_active_customers(read_order_lines(spark, data_dir))


def customer_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's yearly sales change by gained, grown, shrunk and lost customers."""
    return loyalty.build_sales_bridge(read_sales(spark, data_dir))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each yearly cohort's repeat purchase rate by weeks since the first order."""
    return loyalty.compute_repeat_purchase_curve(read_order_lines(spark, data_dir))


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's Gini coefficient and the sales share of its top customers."""
    return loyalty.compute_sales_concentration(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes."""
    return products.assign_abc_classes(read_sales(spark, data_dir))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales per month and category, with their prior-month rank."""
    return products.get_monthly_top_products(read_sales(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered, shipped and open lines per region and day."""
    return shipping.compute_backlog(
        read_staged_lines(spark, data_dir, through="region")
    )


def shipping_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 shipping delays per ship mode, region and year."""
    return shipping.compute_delay_percentiles(
        read_sales(spark, data_dir, through="product_id")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs bought together in at least three orders."""
    return baskets.compute_pair_affinity(
        baskets.Baskets.of(read_order_lines(spark, data_dir))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.compute_copurchase_pagerank(
        baskets.Baskets.of(read_order_lines(spark, data_dir))
    )


def frequent_sub_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sub-category itemsets with at least five orders and 0.1% support."""
    return baskets.find_frequent_itemsets(
        read_order_lines(spark, data_dir), "sub_category"
    ).select(
        array_join("members", "|").alias("sub_categories"),
        size("members").cast("bigint").alias("set_size"),
        "orders",
        "support",
    )
