from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import line, make_lines_df, make_staged_sales
from tillhouse.plans.build import build
from tillhouse.reports import panels, sql
from tillhouse.reports.dashboard import dashboard, build_dashboard_table
from tillhouse.reports.saved import refresh_dashboard
from tillhouse.reports.selection import InvalidSelectionError, Selection
from tillhouse.sources.tables import read_report_filters
from tillhouse.warehouse.sales import read_sales
from tillhouse.warehouse.staging import STAGING_TABLE, Staging
from tillhouse.warehouse.verdict import BuildFailedError

SELECTION = Selection(date(2023, 1, 2), date(2023, 1, 4), ["East"], ["Stationery"])


@pytest.fixture
def sales(spark):
    rows = [
        line(day, order_id=f"O{day // 2}", order_date=date(2023, 1, day))
        for day in range(1, 6)
    ]
    return make_staged_sales(spark, *rows)


@pytest.mark.parametrize(
    "flaw",
    [{"start_date": None}, {"end_date": None}, {"regions": []}, {"categories": "Pens"}],
)
def test_invalid_selection_is_rejected(flaw):
    with pytest.raises(InvalidSelectionError):
        replace(SELECTION, **flaw)


def test_date_range_is_inclusive(sales):
    assert_same_rows(panels.kpis(sales, SELECTION), [(30.0, 2, 1, 15.0)])


# The SQL injection payload is synthetic test input.
@pytest.mark.parametrize(
    "nothing", [{"end_date": date(2022, 1, 1)}, {"regions": ["x') or ('1' = '1"]}]
)
def test_selection_matching_no_rows_returns_zero_counts_and_null_amounts(
    sales, nothing
):
    assert_same_rows(
        panels.kpis(sales, replace(SELECTION, **nothing)), [(None, 0, 0, None)]
    )


def test_refresh_writes_panels_for_every_saved_filter(spark, warehouse, awkward_dir):
    refresh_dashboard(
        read_sales(spark, awkward_dir),
        read_report_filters(spark, awkward_dir),
        warehouse,
    )
    assert_matches_sql(
        warehouse.read("report_monthly_trend"),
        sql.SAVED_FILTER_MONTHLY_TREND,
        awkward_dir,
    )
    assert_matches_sql(
        warehouse.read("report_region_category"),
        sql.SAVED_FILTER_REGION_CATEGORY,
        awkward_dir,
    )
    assert_matches_sql(
        warehouse.read("report_top_products"),
        sql.SAVED_FILTER_TOP_PRODUCTS,
        awkward_dir,
    )


def test_dashboard_reads_stored_star_schema_and_requires_successful_build(
    spark, warehouse
):
    customer_sales = [(1, "C3", 5.0), (2, "C2", 30.0), (3, "C1", 5.001)]
    rows = [
        line(n, customer_id=customer_id, sales=amount, order_date=date(2022, n, 1))
        for n, customer_id, amount in customer_sales
    ]
    build(Staging(make_lines_df(spark, rows)), warehouse)
    warehouse.replace(STAGING_TABLE, spark.range(0))

    dashboard_rows = sorted(
        build_dashboard_table(warehouse).collect(), key=lambda row: row.position
    )

    def get_panel_rows(name, *columns):
        return [
            tuple(row[column] for column in ("position", *columns))
            for row in dashboard_rows
            if row.panel == name
        ]

    assert get_panel_rows(
        "report_kpis", "total_sales", "total_orders", "total_customers"
    ) == [(1, 40.001, 3, 3)]
    assert get_panel_rows("report_monthly_trend", "cumulative_sales") == [
        (1, 5.0),
        (2, 35.0),
        (3, 40.001),
    ]
    assert get_panel_rows("mart_customer_summary", "customer_id") == [
        (1, "C2"),
        (2, "C1"),
        (3, "C3"),
    ]
    assert [row.customer_id for row in dashboard(warehouse)["Customers"].collect()] == [
        "C2",
        "C1",
        "C3",
    ]

    build(Staging(make_lines_df(spark, [line(1, sales=None)])), warehouse)
    with pytest.raises(BuildFailedError, match="sales fails not_null"):
        build_dashboard_table(warehouse)
