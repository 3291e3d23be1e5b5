"""The 47 data quality checks that the warehouse must pass."""

from __future__ import annotations

from collections.abc import Collection

from tillhouse.quality.checks import (
    Check,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from tillhouse.warehouse import rfm
from tillhouse.warehouse.dimensions import (
    CALENDAR_TABLE,
    CUSTOMER,
    KEYED_DIMENSIONS,
    PRODUCT,
)
from tillhouse.warehouse.fact import (
    REQUIRED_FACT_COLUMNS,
    FACT_TABLE,
    REQUIRED_LOCATION_COLUMNS,
)
from tillhouse.warehouse.staging import STAGING_TABLE

# Business-defined accepted values per column. Values must match exactly.
ACCEPTED = {
    "ship_mode": ("Standard Class", "Second Class", "First Class", "Same Day"),
    "region": ("South", "West", "Central", "East"),
    "segment": ("Consumer", "Corporate", "Home Office"),
}


def _key(table: str, column: str) -> tuple[Check, Check]:
    return unique(table, column), not_null(table, column)


# Row-level checks that apply to order lines from both the export and the change feed.
LINE_CHECKS = (
    not_null(STAGING_TABLE, "order_id"),
    not_null(STAGING_TABLE, "sales"),
    *(
        accepted_values(STAGING_TABLE, column, values)
        for column, values in ACCEPTED.items()
    ),
)
STAGING_CHECKS = (*_key(STAGING_TABLE, "row_id"), *LINE_CHECKS)

REFERENTIAL_CHECKS = (
    *(
        relationships(FACT_TABLE, dim.key, dim.table, dim.key)
        for dim in KEYED_DIMENSIONS
    ),
    relationships(FACT_TABLE, "order_date_key", CALENDAR_TABLE, "date_key"),
    relationships(FACT_TABLE, "ship_date_key", CALENDAR_TABLE, "date_key"),
)
STAR_CHECKS = (
    *(check for dim in KEYED_DIMENSIONS for check in _key(dim.table, dim.key)),
    *_key(CUSTOMER.table, "customer_id"),
    *_key(PRODUCT.table, "product_id"),
    *_key(CALENDAR_TABLE, "date_key"),
    *_key(CALENDAR_TABLE, "date_day"),
    *_key(FACT_TABLE, "row_id"),
    not_null(FACT_TABLE, "sales"),
    *(not_null(FACT_TABLE, check.column) for check in REFERENTIAL_CHECKS),
    *REFERENTIAL_CHECKS,
)

MART_CHECKS = (
    *_key("mart_monthly_sales", "month"),
    not_null("mart_region_category", "region"),
    not_null("mart_region_category", "category"),
    not_null("mart_top_products", "rank_in_category"),
    *_key("mart_customer_summary", "customer_id"),
    accepted_values("mart_customer_summary", "customer_segment", rfm.SEGMENTS),
    not_null("mart_shipping_performance", "ship_mode"),
)

ALL_CHECKS = (*STAGING_CHECKS, *STAR_CHECKS, *MART_CHECKS)

# If the staged lines pass these checks, the warehouse built from them passes all of the checks above.
QUARANTINE_CHECKS = (
    *LINE_CHECKS,
    *(
        not_null(STAGING_TABLE, column)
        for column in (*REQUIRED_FACT_COLUMNS, *REQUIRED_LOCATION_COLUMNS, "category")
    ),
)


def get_checks_for_tables(tables: Collection[str]) -> list[Check]:
    return [check for check in ALL_CHECKS if check.table in tables]
