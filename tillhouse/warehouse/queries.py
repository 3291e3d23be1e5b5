"""Standalone jobs that each build one warehouse table from a data directory, write it and read it back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse import export, marts
from tillhouse.warehouse.dimensions import (
    CALENDAR_TABLE,
    CUSTOMER,
    KEYED_DIMENSIONS,
    LOCATION,
    PRODUCT,
    SHIP_MODE,
    Dimension,
    build_calendar,
)
from tillhouse.warehouse.fact import (
    FACT_COLUMNS,
    FACT_SOURCE_COLUMNS,
    build_fact,
    write_fact,
)
from tillhouse.warehouse.sales import read_sales
from tillhouse.warehouse.staging import (
    STAGING_TABLE,
    read_staged_lines,
    read_staging,
    stage_export,
)


def stg_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export, deduplicating by row id and trimming names."""
    return _get_output_warehouse(spark).replace(
        STAGING_TABLE, stage_export(spark, data_dir).lines()
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per customer id."""
    return _write_dimension(
        CUSTOMER, read_staged_lines(spark, data_dir, through="segment")
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one row per product id."""
    return _write_dimension(
        PRODUCT, read_staged_lines(spark, data_dir, through="product_name")
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with one row per (country, region, state, city, postal code)."""
    return _write_dimension(
        LOCATION, read_staged_lines(spark, data_dir, through="region")
    )


def dim_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ship mode dimension, with one row per mode, including modes outside the accepted values."""
    return _write_dimension(
        SHIP_MODE, read_staged_lines(spark, data_dir, through="ship_mode")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the earliest to the latest order or ship date."""
    staged = read_staged_lines(spark, data_dir, through="ship_date")
    return _get_output_warehouse(spark).replace(CALENDAR_TABLE, build_calendar(staged))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from complete lines, with customer, product, location, ship mode and date keys."""
    with scratch_scope(spark):
        staged = read_staging(spark, data_dir).for_rereading(*FACT_SOURCE_COLUMNS)
        jobs = {d.table: partial(d.build, staged) for d in KEYED_DIMENSIONS}
        fact = build_fact(staged, run_concurrently(spark, jobs))
        return write_fact(_get_output_warehouse(spark), fact).select(*FACT_COLUMNS)


def sales_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact rows with all dimension attributes, partitioned by order month."""
    with scratch_scope(spark):
        return export.publish_wide_sales(
            read_sales(spark, data_dir), _get_output_warehouse(spark)
        )


def mart_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of sales and orders per month, with running total and growth."""
    return _write_mart(spark, data_dir, "mart_monthly_sales")


def mart_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of each category's sales, orders, customers, rank and share within each region."""
    return _write_mart(spark, data_dir, "mart_region_category")


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of the top ten products by sales in each category."""
    return _write_mart(spark, data_dir, "mart_top_products")


def mart_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of each customer's recency, frequency, spend, quartile scores and segment."""
    return _write_mart(spark, data_dir, "mart_customer_summary")


def mart_shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of shipping delay and sales per ship mode and region."""
    return _write_mart(spark, data_dir, "mart_shipping_performance")


def _get_output_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.for_job(spark, "tables")


def _write_dimension(dimension: Dimension, staged: DataFrame) -> DataFrame:
    spark = staged.sparkSession
    with scratch_scope(spark):
        return _get_output_warehouse(spark).replace(
            dimension.table, dimension.build(staged)
        )


def _write_mart(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    with scratch_scope(spark):
        return _get_output_warehouse(spark).replace(
            table, marts.MARTS[table](read_sales(spark, data_dir))
        )
