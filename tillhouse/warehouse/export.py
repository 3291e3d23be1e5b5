"""Denormalized export of the star schema, so analysts can query it without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start, ship_delay
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.storage import Warehouse, rebalance_by_partition
from tillhouse.warehouse.dimensions import CUSTOMER, LOCATION, PRODUCT
from tillhouse.warehouse.sales import Sales

WIDE_TABLE = "sales_wide"


def build_wide_sales(sales: Sales) -> DataFrame:
    return sales.lines(*LINE_COLUMNS).select(
        "row_id",
        "order_id",
        month_start("order_date").alias("order_month"),
        "order_date",
        "ship_date",
        ship_delay().alias("ship_delay_days"),
        "ship_mode",
        *CUSTOMER.columns,
        *PRODUCT.columns,
        *LOCATION.identity,
        "sales",
    )


def publish_wide_sales(sales: Sales, warehouse: Warehouse) -> DataFrame:
    """Write the wide table partitioned by order month and return the stored table."""
    return warehouse.replace(
        WIDE_TABLE,
        rebalance_by_partition(build_wide_sales(sales), "order_month"),
        "order_month",
    )
