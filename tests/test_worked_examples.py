"""Test loyalty analytics and data quality audits against hand-calculated results on small datasets."""

from __future__ import annotations

from datetime import date

from tests.compare import assert_same_rows
from tests.samples import HEADER, line, make_lines_df, record, make_staged_sales
from tillhouse.analytics import loyalty
from tillhouse.ingest.inspection import find_missing_id_ranges
from tillhouse.quality.consistency import find_duplicate_entries
from tillhouse.quality.drift import compute_distribution_drift
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import EXPORT_LINE


def test_year_over_year_sales_bridge(spark):
    sales_by_year = {
        2022: {"grows": 10.0, "shrinks": 20.0, "leaves": 7.0},
        2023: {"grows": 15.0, "shrinks": 18.0, "new": 4.0},
    }
    rows = [
        line(0, customer_id=customer, order_date=date(year, 6, 1), sales=amount)
        for year, sales_by_customer in sales_by_year.items()
        for customer, amount in sales_by_customer.items()
    ]
    expected_2022 = ("East", 2022, 0.0, 37.0, 0.0, 0.0, 0.0, 37.0, 3, 0)
    expected_2023 = ("East", 2023, 37.0, 4.0, 5.0, -2.0, -7.0, 37.0, 1, 1)
    assert_same_rows(
        loyalty.build_sales_bridge(make_staged_sales(spark, *rows)),
        [expected_2022, expected_2023],
    )


def test_repeat_purchase_curve_right_censors_recent_customers(spark):
    order_days = {"quick": [1, 4], "slow": [1, 22], "never": [1], "recent": [12]}
    rows = [
        line(0, customer_id=name, order_date=date(2023, 1, day))
        for name in order_days
        for day in order_days[name]
    ]
    expected = [(2023, 1, 4, 1, 1 / 4), (2023, 3, 2, 1, 1 - 3 / 4 * 1 / 2)]
    assert_same_rows(
        loyalty.compute_repeat_purchase_curve(make_lines_df(spark, rows)), expected
    )


def test_sales_concentration_among_customers_with_positive_spend(spark):
    rows = [
        line(0, customer_id=str(index), sales=amount)
        for index, amount in enumerate([70.0, 10.0, 10.0, 10.0, -5.0])
    ]
    gini = 6 * 60 / (2 * 4 * 4 * 25)
    assert_same_rows(
        loyalty.compute_sales_concentration(make_staged_sales(spark, *rows), [1, 50]),
        [("East", 4, 100.0, gini, 0.7, 0.8)],
    )


def test_renamed_value_is_detected_as_drift(spark):
    regions = {1: ["East", "West"], 2: ["East", "West", "west", "west"]}
    rows = [
        line(0, order_date=date(2023, month, 1), region=name)
        for month in regions
        for name in regions[month]
    ]
    drift_df = compute_distribution_drift(make_lines_df(spark, rows), ["region"])
    assert_same_rows(drift_df, [("region", date(2023, 2, 1), 4, 0.5, "west", 0.5)])


def test_duplicate_entries_require_same_order_product_and_amount(spark):
    rows = [line(row_id, order_id="O") for row_id in (3, 5, 9)]
    rows += [
        line(10, order_id="O", sales=11.0),
        line(11, order_id="O", product_id="P2"),
        line(12),
    ]
    assert_same_rows(
        find_duplicate_entries(make_lines_df(spark, rows)),
        [("O", "P1", 10.0, 3, 3, 9, 20.0)],
    )


def test_row_id_of_malformed_record_is_reported_missing(spark):
    # Row ID 3 has a deliberately malformed amount.
    csv_lines = [
        HEADER,
        *(record(line(row_id)) for row_id in (1, 2, 2, 6, 8)),
        record(line(3, sales="$1")),
    ]
    export_rows = [
        (line_number, "a.csv", line_number, text)
        for line_number, text in enumerate(csv_lines, 1)
    ]
    assert_same_rows(
        find_missing_id_ranges(create_literal_df(spark, export_rows, EXPORT_LINE)),
        [(3, 5, 3), (7, 7, 1)],
    )
