"""Job entry points that run the dashboard reports against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.build import build_with_quarantine
from tillhouse.reports import panels
from tillhouse.reports.dashboard import build_dashboard_table
from tillhouse.reports.saved import SavedReports, refresh_dashboard
from tillhouse.reports.selection import Selection
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_report_filters
from tillhouse.warehouse import marts, rfm
from tillhouse.warehouse.sales import read_sales
from tillhouse.warehouse.staging import stage_export

# The selection applied when the dashboard first loads.
DEFAULT_SELECTION = Selection(
    start_date=date(2022, 3, 15),
    end_date=date(2024, 2, 10),
    regions=("West", "East", "South"),
    categories=("Furnishings", "Electronics", "Stationery"),
)


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order date range, regions and categories available as filters."""
    return panels.filter_options(read_sales(spark, data_dir, through="category"))


def report_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return total sales, order and customer counts, and average order value for a selection."""
    return panels.kpis(read_sales(spark, data_dir), selection)


def report_monthly_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly sales with a running total for a selection."""
    return panels.monthly_trend(read_sales(spark, data_dir), selection)


def report_region_category(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return sales by region and category for a selection."""
    return panels.region_category(read_sales(spark, data_dir), selection)


def report_top_products(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top ten product names by sales for a selection."""
    return panels.top_products(read_sales(spark, data_dir), selection)


def report_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each RFM (recency, frequency, monetary) segment."""
    lines = read_sales(spark, data_dir).lines(
        "customer_id", "order_id", "order_date", "sales"
    )
    return panels.segment_counts(rfm.score_customers(rfm.customer_measures(lines)))


def report_shipping_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ship mode and region pairs by ascending average shipping delay."""
    return panels.shipping_by_delay(
        marts.shipping_performance(read_sales(spark, data_dir))
    )


def saved_filter_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by sales for each saved filter."""
    return SavedReports(
        read_sales(spark, data_dir), read_report_filters(spark, data_dir)
    ).top_products()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved filter's monthly trend, regional breakdown and top products, and return its KPIs."""
    warehouse = Warehouse.for_job(spark, "dashboard")
    return refresh_dashboard(
        read_sales(spark, data_dir), read_report_filters(spark, data_dir), warehouse
    )


def dashboard_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, quarantining invalid rows, then compute the dashboard from its star schema and marts."""
    warehouse = Warehouse.for_job(spark, "warehouse")
    build_with_quarantine(stage_export(spark, data_dir), warehouse)
    return build_dashboard_table(warehouse)
