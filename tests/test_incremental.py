"""Tests for incremental loads with late, duplicate and out-of-order changes."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.faults import list_data_files, stop_at
from tests.samples import (
    make_change,
    make_changes_df,
    line,
    make_lines_df,
    write_tables,
)
from tillhouse.incremental import monthly, star
from tillhouse.incremental.dimensions import upsert_members
from tillhouse.incremental.lines import LineTable
from tillhouse.sources.loads import atomic_load
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse import layers
from tillhouse.warehouse.dimensions import CUSTOMER
from tillhouse.warehouse.fact import IDS_PER_RANGE


def test_late_and_replayed_changes_do_not_overwrite_newer_changes(spark, warehouse):
    table = LineTable("lines", ("row_id", "sales", "origin"))
    table.start_from(warehouse, make_lines_df(spark, [line(1), line(2), line(3)]))
    first_batch = [
        make_change(5, 1, hour=2, is_deleted=True),
        make_change(6, 2, hour=2, is_deleted=True),
        make_change(7, 4, sales=7.0),
    ]
    second_batch = [
        make_change(8, 1, hour=1),
        make_change(4, 2, hour=3, sales=None),
        make_change(3, 4, sales=3.0),
    ]
    final_rows = [(3, 10.0, "export"), (4, 7.0, "inserted"), (2, None, "updated")]
    for changes, expected, expect_rewrite in (
        (first_batch, final_rows[:2], True),
        (second_batch, final_rows, True),
        (first_batch, final_rows, False),
    ):
        files_before = list_data_files(warehouse.path("lines"))
        with atomic_load(warehouse) as load:
            table.merge(load, make_changes_df(spark, changes))
        assert_same_rows(
            spark.read.parquet(warehouse.path("lines")).drop("block"), expected
        )
        assert (
            list_data_files(warehouse.path("lines")) != files_before
        ) == expect_rewrite
    assert_same_rows(table.read(warehouse), final_rows)


def test_single_change_to_large_table_rewrites_one_block(spark, warehouse):
    table = LineTable("lines", ("row_id", "sales"))
    table.start_from(
        warehouse,
        make_lines_df(spark, [line(row_id) for row_id in range(0, 200_000, 200)]),
    )
    files_before = list_data_files(warehouse.path("lines"))
    with atomic_load(warehouse) as load:
        table.merge(load, make_changes_df(spark, [make_change(1, 70_000, sales=1.0)]))
    assert {
        file.parent.name
        for file in files_before ^ list_data_files(warehouse.path("lines"))
    } == {"block=1"}
    assert (
        spark.read.parquet(warehouse.path("lines")).groupBy().sum("sales").first()[0]
        == 9_991
    )


def test_merge_includes_prior_changes_and_reinitialising_discards_them(
    spark, warehouse
):
    table = LineTable("lines", ("row_id", "sales"))
    export_df = make_lines_df(spark, [line(1), line(2)])
    table.start_from(warehouse, export_df)
    with atomic_load(warehouse) as load:
        table.merge(
            load,
            make_changes_df(
                spark, [make_change(1, 1, sales=1.0), make_change(2, 3, sales=3.0)]
            ),
        )
    with atomic_load(warehouse) as load:
        merge_result = table.merge(
            load, make_changes_df(spark, [make_change(3, 1, sales=5.0)])
        )
        assert_same_rows(merge_result.before.select(*table.columns), [(1, 1.0)])
        assert_same_rows(merge_result.after.select(*table.columns), [(1, 5.0)])
        assert_same_rows(
            merge_result.table.select(*table.columns), [(1, 5.0), (2, 10.0), (3, 3.0)]
        )

    table.start_from(warehouse, export_df)
    assert_same_rows(
        table.read(warehouse).select(*table.columns), [(1, 10.0), (2, 10.0)]
    )


def test_upsert_preserves_surrogate_keys_and_is_idempotent(spark, warehouse):
    warehouse.replace(
        CUSTOMER.table, CUSTOMER.build(make_lines_df(spark, [line(1, customer_id="M")]))
    )
    changes_df = make_changes_df(
        spark,
        [
            make_change(1, 1, customer_id="M", customer_name=" Zed"),
            make_change(2, 2, customer_id="A"),
        ],
    )
    members = [(1, "M", "Zed", "Consumer"), (2, "A", "Ada Quill", "Consumer")]
    for statuses in (["updated", "inserted"], ["unchanged", "unchanged"]):
        expected = [(*member, status) for member, status in zip(members, statuses)]
        assert_same_rows(upsert_members(warehouse, CUSTOMER, changes_df), expected)


def test_star_load_is_idempotent_and_enforces_referential_integrity(
    spark, warehouse, monkeypatch
):
    export_rows = [line(1), line(2, order_date=date(2022, 12, 30))]
    layers.write_through(layers.FACT, warehouse, make_lines_df(spark, export_rows))
    december_files = list_data_files(
        warehouse.path("fact_sales/order_month_key=202212")
    )
    changes_df = make_changes_df(
        spark, [make_change(1, 1, customer_id="A", order_date=date(2023, 2, 1))]
    )

    with monkeypatch.context() as patch, pytest.raises(
        star.ReferentialIntegrityError, match="product_key"
    ):
        original_build_fact = star.build_fact
        patch.setattr(
            star,
            "build_fact",
            lambda *args: original_build_fact(*args).withColumn("product_key", lit(99)),
        )
        star.load_changes(warehouse, changes_df)
    assert warehouse.read("dim_customer").count() == 1

    for _ in range(2):
        star.load_changes(warehouse, changes_df)
        fact_df = warehouse.read("fact_sales").select(
            "row_id", "customer_key", "order_date_key"
        )
        assert_same_rows(fact_df, [(1, 2, 20230201), (2, 1, 20221230)])
        assert_same_rows(
            warehouse.read("dim_customer").select("customer_key", "customer_id"),
            [(1, "C1"), (2, "A")],
        )
        assert warehouse.read("dim_date").count() == 34
    assert (
        list_data_files(warehouse.path("fact_sales/order_month_key=202212"))
        == december_files
    )


def test_load_does_not_read_or_rewrite_unaffected_blocks_in_month_partition(
    spark, warehouse
):
    unchanged_id, updated_id, deleted_id = (block * IDS_PER_RANGE for block in range(3))
    export_rows = [
        line(unchanged_id),
        line(updated_id),
        line(updated_id + 1),
        line(deleted_id),
    ]
    layers.write_through(layers.FACT, warehouse, make_lines_df(spark, export_rows))
    files_before = list_data_files(warehouse.path("fact_sales"))
    (unaffected_file,) = list_data_files(
        warehouse.path("fact_sales/order_month_key=202301/block=0")
    )
    original_bytes = unaffected_file.read_bytes()

    # Deliberately corrupt the file so that any read of this block fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    changes = [
        make_change(1, updated_id, sales=1.0),
        make_change(2, deleted_id, is_deleted=True),
    ]
    star.load_changes(warehouse, make_changes_df(spark, changes))
    assert {
        file.parent.name
        for file in files_before ^ list_data_files(warehouse.path("fact_sales"))
    } == {"block=1", "block=2"}

    unaffected_file.write_bytes(original_bytes)
    fact_df = warehouse.read("fact_sales").select("row_id", "sales")
    assert_same_rows(
        fact_df, [(unchanged_id, 10.0), (updated_id, 1.0), (updated_id + 1, 10.0)]
    )


def test_first_load_after_partitioned_build_rewrites_only_affected_staging_blocks(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", order_lines=[line(1), line(1), line(70_000)]
    )
    # The rebuild must discard the first iteration's change, even though it has the later timestamp.
    for hour in (9, 1):
        layers.write_through(
            layers.STAGING,
            warehouse,
            star.stage_for_incremental_loads(spark, data_dir).lines(),
        )
        files_before = list_data_files(warehouse.path("stg_order_lines"))
        star.stage_changes(
            warehouse,
            make_changes_df(
                spark, [make_change(hour, 70_000, hour=hour, sales=float(hour))]
            ),
        )
        assert {
            file.parent.name
            for file in files_before
            ^ list_data_files(warehouse.path("stg_order_lines"))
        } == {"block=1"}
        assert_same_rows(
            star.STAGED_LINES.read(warehouse).select("row_id", "sales"),
            [(1, 10.0), (70_000, hour * 1.0)],
        )

    star.stage_changes(
        warehouse,
        make_changes_df(spark, [make_change(2, 70_000, hour=0, is_deleted=True)]),
    )
    assert star.STAGED_LINES.read(warehouse).count() == 2


@pytest.mark.thorough
def test_star_rebuild_discards_state_from_interrupted_load(spark, warehouse):
    layers.write_through(layers.FACT, warehouse, make_lines_df(spark, [line(1)]))
    with stop_at(
        Warehouse, "replace_partitions", when=lambda table, *_: table == "fact_sales"
    ):
        star.load_changes(
            warehouse, make_changes_df(spark, [make_change(9, 1, hour=9, sales=9.0)])
        )

    layers.write_through(
        layers.FACT, warehouse, make_lines_df(spark, [line(1), line(2)])
    )
    star.load_changes(warehouse, make_changes_df(spark, [make_change(1, 1, sales=1.0)]))
    assert_same_rows(
        warehouse.read("fact_sales").select("row_id", "sales"), [(1, 1.0), (2, 10.0)]
    )


def test_correction_restates_running_total_and_growth_for_later_months(
    spark, warehouse
):
    monthly.initialise_mart(
        warehouse,
        make_lines_df(
            spark, [line(1), line(2, order_date=date(2023, 2, 5), sales=30.0)]
        ),
    )
    for expected_restated in ([True, False], [False, False]):
        comparison_df = monthly.restate_mart(
            warehouse, make_changes_df(spark, [make_change(1, 1, sales=20.0)])
        )
        assert [
            row.restated for row in sorted(comparison_df.collect())
        ] == expected_restated
        expected = [
            (date(2023, 1, 1), 20.0, 1, 20.0, None),
            (date(2023, 2, 1), 30.0, 1, 50.0, 50.0),
        ]
        assert_same_rows(warehouse.read(monthly.MART_TABLE), expected)
