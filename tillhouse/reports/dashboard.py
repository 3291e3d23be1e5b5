"""Assemble the full dashboard from a built warehouse."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from tillhouse.functions.columns import union_all
from tillhouse.operators.ordering import number_rows
from tillhouse.reports import panels
from tillhouse.reports.selection import InvalidSelectionError, Selection
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.fact import FACT_TABLE
from tillhouse.warehouse.layers import read_star
from tillhouse.warehouse.sales import Sales, StarSales
from tillhouse.warehouse.verdict import require_passed_build

# Combined schema of all panels.
_PANEL_SCHEMA = """
    panel string, position bigint, month date, region string, category string, product_name string, ship_mode string,
    segment string, total_sales double, total_orders bigint, total_customers bigint, avg_order_value double,
    cumulative_sales double, clients bigint, avg_ship_delay_days double, min_ship_delay_days bigint,
    max_ship_delay_days bigint, customer_id string, customer_name string, frequency bigint, monetary double,
    last_order_date date, recency_days bigint, recency_score bigint, frequency_score bigint, monetary_score bigint,
    customer_segment string"""


def read_validated_sales(warehouse: Warehouse) -> StarSales:
    """Read the star schema after verifying that its build passed, so reports never use a failed build."""
    require_passed_build(warehouse)
    return StarSales(read_star(warehouse))


def get_full_selection(sales: Sales) -> Selection:
    """Select all order dates, regions and categories. Only the few filter options are collected to the driver."""
    options = defaultdict(list)
    for row in panels.filter_options(sales).dropna().collect():
        options[row.filter_option].append(row.value)
    if not options["min_order_date"]:
        raise InvalidSelectionError("There are no sales to select from.")
    start_date, end_date = (
        date.fromisoformat(*options[bound])
        for bound in ("min_order_date", "max_order_date")
    )
    return Selection(start_date, end_date, options["region"], options["category"])


def dashboard(warehouse: Warehouse, **filters: object) -> dict[str, DataFrame]:
    """Return the panels keyed by title. `filters` are `Selection` fields; omitted ones select all values.

    The last three panels ignore the selection and use their marts unfiltered.
    """
    sales = read_validated_sales(warehouse)
    has_all_fields = len(filters) == len(fields(Selection))
    selection = (
        Selection(**filters)
        if has_all_fields
        else replace(get_full_selection(sales), **filters)
    )
    return {
        "Headline figures": panels.kpis(sales, selection),
        "Monthly trend": panels.monthly_trend(sales, selection),
        "Regions and categories": panels.region_category(sales, selection),
        "Top products": panels.top_products(sales, selection),
        "Customer segments": panels.segment_counts(
            warehouse.read("mart_customer_summary")
        ),
        "Customers": panels.customers_by_spend(warehouse.read("mart_customer_summary")),
        "Shipping": panels.shipping_by_delay(
            warehouse.read("mart_shipping_performance")
        ),
    }


def build_dashboard_table(warehouse: Warehouse) -> DataFrame:
    """Union all panels for the full selection, one row per `panel` and `position`. Empty if there are no sales."""
    sales = read_validated_sales(warehouse)
    empty_df = create_literal_df(warehouse.spark, [], _PANEL_SCHEMA)
    if warehouse.read(FACT_TABLE).isEmpty():
        return empty_df
    selection = get_full_selection(sales)
    customers = warehouse.read("mart_customer_summary")

    def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
        return df.withColumn("position", row_number().over(Window.orderBy(*order_by)))

    panel_dfs = {
        "report_kpis": panels.kpis(sales, selection).withColumn("position", lit(1)),
        "report_monthly_trend": with_position(
            panels.monthly_trend(sales, selection), "month"
        ),
        "report_region_category": with_position(
            panels.region_category(sales, selection), "region", "category"
        ),
        "report_top_products": panels.top_products(sales, selection),
        "report_shipping_by_delay": panels.shipping_by_delay(
            warehouse.read("mart_shipping_performance")
        ),
        "report_segment_counts": with_position(
            panels.segment_counts(customers), desc("clients"), "segment"
        ),
        "mart_customer_summary": number_rows(
            customers, panels.spend_sort_order(), "position"
        ),
    }
    return union_all(
        [
            empty_df,
            *(df.withColumn("panel", lit(name)) for name, df in panel_dfs.items()),
        ]
    )
