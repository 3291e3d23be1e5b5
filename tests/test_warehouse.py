"""Test error-prone warehouse rules on small datasets."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import line, make_lines_df, make_staged_sales
from tillhouse.plans.build import build
from tillhouse.reports.queries import report_kpis
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse import export, layers, marts, sql
from tillhouse.warehouse.dimensions import CUSTOMER, build_calendar
from tillhouse.warehouse.sales import StagedSales, StarSales
from tillhouse.warehouse.staging import (
    STAGED_FROM_CONF,
    STAGING_TABLE,
    Staging,
    read_staged_lines,
    stage_order_lines,
)
from tillhouse.warehouse.verdict import BuildFailedError


@pytest.fixture(scope="module")
def star(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    return layers.write_through(
        layers.MART, warehouse, read_staged_lines(spark, awkward_dir)
    )


def test_staging_keeps_first_duplicate_in_raw_sort_order_and_trims_only_spaces(spark):
    duplicates = [
        line(1, customer_name="Abe"),
        line(1, customer_name=" Zed\t "),
        line(1, ship_date=None, customer_name=""),
    ]
    assert_same_rows(
        stage_order_lines(make_lines_df(spark, duplicates)),
        [line(1, customer_name="Zed\t").values()],
    )


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_null_row_ids_are_deduplicated_with_and_without_broadcast(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [line(1), line(None, sales=1.0), line(None, sales=2.0)]
    assert_same_rows(
        stage_order_lines(make_lines_df(spark, rows)),
        [row.values() for row in rows[:2]],
    )


def test_staging_table_reuse_requires_matching_source_and_passing_checks(
    spark, warehouse, configure
):
    configure(STAGED_FROM_CONF, warehouse.root)
    build(Staging(make_lines_df(spark, [line(1)]), source="exports/"), warehouse)
    assert_same_rows(
        read_staged_lines(spark, "exports", through="order_id"), [(1, "O1")]
    )
    with pytest.raises(BuildFailedError, match="not from elsewhere"):
        read_staged_lines(spark, "elsewhere")

    build(
        Staging(make_lines_df(spark, [line(1, region="west")]), source="exports"),
        warehouse,
    )
    with pytest.raises(BuildFailedError, match="region fails accepted_values"):
        report_kpis(spark, "exports")


def test_staging_column_subset_matches_full_staging(spark, awkward_dir):
    subset_df = read_staged_lines(spark, awkward_dir, through="segment")
    assert_same_rows(
        subset_df, read_staged_lines(spark, awkward_dir).select(*subset_df.columns)
    )


def test_dimension_attributes_are_resolved_independently(spark):
    rows = [
        line(1, customer_name="A", segment="Corporate"),
        line(2, customer_name="B"),
        line(3, customer_id=None),
    ]
    expected = [(1, "C1", "B", "Corporate"), (2, None, "Ada Quill", "Consumer")]
    assert_same_rows(CUSTOMER.build(make_lines_df(spark, rows)), expected)


def test_calendar_is_contiguous_through_ship_date(spark):
    lines_df = make_lines_df(
        spark, [line(1, order_date=date(2017, 1, 1), ship_date=date(2017, 3, 1))]
    )
    days = sorted(build_calendar(lines_df).collect())
    assert len(days) == 60
    assert days[0] == (20170101, date(2017, 1, 1), 2017, 1, 1, 1, "Sunday", 0, 2016, 52)


def test_growth_skips_missing_months_and_is_null_after_zero_sales(spark):
    amounts = {1: 10.0, 3: 15.0, 4: 0.0, 5: 7.0}
    sales = make_staged_sales(
        spark,
        *[
            line(m, order_date=date(2023, m, 9), sales=x, city=None)
            for m, x in amounts.items()
        ],
    )
    trend = sorted(marts.monthly_sales(sales).collect())
    assert [row[-2:] for row in trend] == [
        (10.0, None),
        (25.0, 50.0),
        (25.0, -100.0),
        (32.0, None),
    ]


def test_tied_categories_share_rank_and_zero_region_total_gives_null_shares(spark):
    amounts = [("A", 0.1), ("A", 0.2), ("B", 0.3), ("C", -0.6)]
    sales = make_staged_sales(
        spark,
        *[
            line(i, product_id=c, category=c, sales=x)
            for i, (c, x) in enumerate(amounts)
        ],
    )
    ranks_df = marts.region_category(sales).select(
        "category", "category_rank_in_region", "pct_of_region_sales"
    )
    assert_same_rows(ranks_df, [("A", 1, None), ("B", 1, None), ("C", 3, None)])


def test_segment_rules_apply_in_priority_order(spark):
    customers = [("best", 4, 9), ("loyal", 3, 1), ("ordinary", 2, 8), ("leaving", 1, 2)]
    rows = [
        line(
            10 * order_count + order_index,
            customer_id=name,
            order_date=date(2023, 1, day),
        )
        for name, order_count, day in customers
        for order_index in range(order_count)
    ]
    segments_df = marts.customer_summary(make_staged_sales(spark, *rows)).select(
        "customer_id", "recency_days", "customer_segment"
    )
    assert_same_rows(
        segments_df,
        [
            ("best", 0, "Champion"),
            ("loyal", 8, "Client fidèle"),
            ("ordinary", 1, "Standard"),
            ("leaving", 7, "À risque"),
        ],
    )


@pytest.mark.parametrize("table", [*layers.STAR_TABLES, *marts.MARTS])
def test_tables_built_from_persisted_layers_match_sql(star, awkward_dir, table):
    assert_matches_sql(
        star[table].drop("order_month_key", "block"),
        getattr(sql, table.upper()),
        awkward_dir,
    )


def test_star_schema_sales_match_staged_sales(star):
    period = (date(2022, 12, 31), date(2024, 1, 1))
    staged = StagedSales(Staging(star[STAGING_TABLE]))
    assert_same_rows(
        StarSales(star).lines(*LINE_COLUMNS, period=period),
        staged.lines(*LINE_COLUMNS, period=period),
    )


def test_wide_table_is_partitioned_by_order_month(spark, warehouse):
    sales = make_staged_sales(spark, line(1), line(2, order_date=date(2024, 2, 29)))
    partitions = {
        file.split("/")[-2]
        for file in export.publish_wide_sales(sales, warehouse).inputFiles()
    }
    assert partitions == {"order_month=2023-01-01", "order_month=2024-02-01"}
