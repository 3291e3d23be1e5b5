"""Job entry points that compute approximate analytics for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import distinct, frequent, quantiles, sampling
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_report_filters
from tillhouse.warehouse.sales import read_sales
from tillhouse.warehouse.staging import read_staged_lines, read_staging


def approx_region_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate distinct orders and customers, per month and overall."""
    with scratch_scope(spark):
        summary = _get_output_warehouse(spark).replace(
            "monthly_summary", distinct.monthly_summary(read_sales(spark, data_dir))
        )
    return distinct.estimate_region_category_counts(summary)


def approx_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate the KPIs for each saved filter."""
    with scratch_scope(spark):
        summary = _get_output_warehouse(spark).replace(
            "daily_summary", distinct.daily_summary(read_sales(spark, data_dir))
        )
    return distinct.estimate_filter_kpis(summary, read_report_filters(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles for each region."""
    return quantiles.estimate_order_value_quantiles(read_sales(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recency, frequency and monetary (RFM) scores. Tied customers get the same score."""
    return quantiles.estimate_rfm_scores(read_sales(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products, customers and cities by order line count."""
    staged = read_staged_lines(spark, data_dir, through="product_id")
    return frequent.find_frequent_values(staged, ["product_id", "customer_id", "city"])


def sample_orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted sample of complete orders, stratified by region to oversample small regions."""
    return sampling.write_sample(
        read_staging(spark, data_dir), _get_output_warehouse(spark)
    )


def _get_output_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.for_job(spark, "tables")
