"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.samples import line, make_lines_df
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.reports import panels
from tillhouse.reports.selection import Selection
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.loads import ChangedKeys
from tillhouse.sources.storage import rebalance_if_scattered
from tillhouse.sources.tables import read_order_lines
from tillhouse.warehouse import layers, marts
from tillhouse.warehouse.dimensions import CUSTOMER
from tillhouse.warehouse.sales import StarSales, read_sales
from tillhouse.warehouse.staging import read_staged_lines, stage_order_lines

JANUARY_SELECTION = Selection(
    date(2023, 1, 1), date(2023, 1, 31), ["East", "West"], ["Stationery"]
)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_prunes_columns_and_pushes_filters_down_to_export_scan(
    spark, small_dir, plan_of
):
    plan = plan_of(
        panels.monthly_trend(read_sales(spark, small_dir), JANUARY_SELECTION)
    )
    (scan,) = [node for node in plan.splitlines() if "order_lines.parquet" in node]
    assert (
        "GreaterThanOrEqual(order_date,2023-01-01)" in scan
        and "In(region, [East,West])" in scan
    )
    assert "product_name" not in scan and "customer_name" not in scan
    assert "hashpartitioning(row_id" not in plan


def test_staging_without_broadcast_deduplicates_map_side_and_shuffles_once(
    spark, small_dir, as_if_large, plan_of
):
    nodes = re.findall(
        r"\w*Exchange|Partial|Final\b|FileScan",
        plan_of(read_staged_lines(spark, small_dir)),
    )
    assert nodes == ["Final", "Exchange", "Partial", "FileScan"]


def test_dimension_attributes_are_selected_without_sorting_order_lines(
    spark, small_dir, plan_of
):
    aggregates = re.findall(
        r"(\w+)Aggregate", plan_of(CUSTOMER.members(read_order_lines(spark, small_dir)))
    )
    assert aggregates[-1] == "Hash"


def test_keys_and_scores_are_assigned_without_a_window(spark, small_dir, plan_of):
    assert "Window" not in plan_of(CUSTOMER.build(read_staged_lines(spark, small_dir)))
    assert "Window" not in plan_of(marts.customer_summary(read_sales(spark, small_dir)))


def test_star_report_prunes_month_partitions_and_skips_unused_dimensions(
    spark, warehouse, plan_of
):
    star = layers.write_through(layers.FACT, warehouse, make_lines_df(spark, [line(1)]))
    plan = plan_of(panels.kpis(StarSales(star), JANUARY_SELECTION))
    assert re.search(r"PartitionFilters: \[[^]]*order_month_key#\d+ >= 202301", plan)
    assert set(re.findall(r"/(dim_\w+)]", plan)) == {"dim_location", "dim_product"}


def test_changed_key_filters_avoid_shuffle_when_only_packed_ids_fit_broadcast(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    changed_rows = [
        (key,) for key in (None, -(2**63), -1_025, -1, 63, 64, 1_024, 2**63 - 1)
    ]
    unchanged_rows = [
        (key,) for key in (-1_024, -64, 0, 1, 127, 1_023, 2**62, 2**63 - 2)
    ]
    changed_keys = ChangedKeys(create_literal_df(spark, changed_rows * 2, "id bigint"))
    df = create_literal_df(spark, changed_rows + unchanged_rows, "id bigint")
    for filtered_df, expected in (
        (changed_keys.among(df), changed_rows),
        (changed_keys.others(df), unchanged_rows),
    ):
        assert "BroadcastHashJoin" in plan_of(
            filtered_df
        ) and "hashpartitioning" not in plan_of(filtered_df)
        assert {tuple(row) for row in filtered_df.collect()} == set(
            expected
        ) and filtered_df.count() == len(expected)
    assert PackedIds.of(df, max_runs=2) is None


def test_staging_limits_shuffle_to_duplicates_when_only_packed_ids_fit_broadcast(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    unique_rows = [line(1), line(2), line(None)]
    staged_df = stage_order_lines(
        make_lines_df(
            spark, [*unique_rows, line(2, sales=99.0), line(None, sales=99.0)]
        )
    )
    assert "Union" in plan_of(staged_df)
    assert_same_rows(staged_df, [row.values() for row in unique_rows])


def test_rebalance_shuffles_only_when_partition_values_are_scattered_across_tasks(
    spark, plan_of
):
    for partition_expr, expect_shuffle in (("id div 8", False), ("id % 8", True)):
        df = spark.range(64, numPartitions=8).selectExpr(f"{partition_expr} as folder")
        assert (
            "Exchange" in plan_of(rebalance_if_scattered(df, "folder"))
        ) == expect_shuffle
