"""End-to-end tests for warehouse builds through the library API and the CLI."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import list_data_files, stop_at
from tests.samples import (
    HEADER,
    make_change,
    make_changes_df,
    line,
    make_lines_df,
    record,
    write_tables,
)
from tillhouse import cli
from tillhouse.incremental.star import stage_for_incremental_loads, unloaded_lines
from tillhouse.plans.build import QUARANTINE_TABLE, build
from tillhouse.plans.refresh import refresh
from tillhouse.plans.sql import WAREHOUSE_BUILD_UNGATED
from tillhouse.reports.dashboard import read_validated_sales
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.layers import (
    DIMENSIONS,
    MART,
    STAGING,
    STAR_TABLES,
    write_through,
)
from tillhouse.warehouse.staging import Staging, stage_export
from tillhouse.warehouse.verdict import CHECK_RESULTS_TABLE, BuildFailedError


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


def test_failed_dimension_check_stops_build_and_preserves_fact_table(spark, warehouse):
    warehouse.replace("fact_sales", spark.range(3))
    files_before = list_data_files(warehouse.path("fact_sales"))
    report = build(
        Staging(make_lines_df(spark, [line(1), line(2, customer_id=None)])), warehouse
    )

    statuses = [outcome.status for outcome in report.outcomes]
    assert statuses == ["passed", "failed", *["passed"] * 4, *["skipped"] * 6]
    assert warehouse.read("dim_customer").count() == 2
    assert list_data_files(warehouse.path("fact_sales")) == files_before
    results_df = warehouse.read(CHECK_RESULTS_TABLE)
    assert results_df.count() == 23
    assert_same_rows(
        results_df.filter("not passed"),
        [("dim_customer", "customer_id", "not_null", 1, False)],
    )
    for failing_call in (
        report.raise_on_failure,
        lambda: read_validated_sales(warehouse),
    ):
        with pytest.raises(BuildFailedError, match="dim_customer.customer_id"):
            failing_call()


def test_build_resumes_after_crash(spark, warehouse, awkward_dir):
    warehouse.replace("fact_sales", spark.range(3).toDF("stale"))
    staged = stage_export(spark, awkward_dir)
    with stop_at(Warehouse, "write_note", when=lambda table, *_: table == "fact_sales"):
        build(staged, warehouse, gated=False, build_id="nightly")
    with pytest.raises(BuildFailedError, match="not finished"):
        read_validated_sales(warehouse)
    with pytest.raises(BuildFailedError, match="as far as the fact"):
        refresh(warehouse, make_changes_df(spark, []))

    files_before = {
        table: list_data_files(warehouse.path(table))
        for table in (*STAGING.tables, *DIMENSIONS.tables)
    }
    report = build(staged, warehouse, gated=False, build_id="nightly")
    assert all(
        list_data_files(warehouse.path(table)) == files
        for table, files in files_before.items()
    )
    assert_matches_sql(
        report.tables(spark).drop("status"), WAREHOUSE_BUILD_UNGATED, awkward_dir
    )
    assert warehouse.read(CHECK_RESULTS_TABLE).count() == 47
    assert build(staged, warehouse, gated=False, build_id="nightly") == report


def test_new_build_overwrites_previous_build(spark, warehouse):
    for rows in ([line(1)], [line(2), line(3)]):
        build(Staging(make_lines_df(spark, rows)), warehouse, through=STAGING)
    assert_same_rows(warehouse.read("stg_order_lines").select("row_id"), [(2,), (3,)])


def test_invalid_change_blocks_star_schema_refresh_until_corrected(spark, warehouse):
    build(
        Staging(
            make_lines_df(
                spark, [line(1), line(2, customer_id="C2", customer_name="Zed")]
            )
        ),
        warehouse,
    )
    files_before = {
        table: list_data_files(warehouse.path(table))
        for table in (*STAR_TABLES, *MART.tables)
    }
    rename_change = make_change(
        1, 2, customer_id="C2", customer_name="Abe", order_date=date(2022, 12, 31)
    )
    invalid_change = make_change(
        2, 3, order_id=None, region="west", ship_mode="Freight"
    )

    report = refresh(warehouse, make_changes_df(spark, [rename_change, invalid_change]))
    assert [(outcome.status, outcome.failed_checks) for outcome in report.outcomes] == [
        ("failed", 3),
        *[("skipped", None)] * 11,
    ]
    assert all(
        list_data_files(warehouse.path(table)) == files
        for table, files in files_before.items()
    )
    with pytest.raises(BuildFailedError, match="region fails accepted_values"):
        read_validated_sales(warehouse)

    assert refresh(
        warehouse, make_changes_df(spark, [make_change(3, 3, hour=1, customer_id="C0")])
    ).passed
    facts_df = read_validated_sales(warehouse).lines(
        "row_id", "customer_key", "customer_name", "order_date"
    )
    defaults = ("Ada Quill", date(2023, 1, 10))
    assert_same_rows(
        facts_df,
        [(1, 1, *defaults), (2, 2, "Abe", date(2022, 12, 31)), (3, 3, *defaults)],
    )


def test_refresh_fetches_new_lines_once_and_preserves_unaffected_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    build(
        stage_for_incremental_loads(
            spark, write_tables(tmp_path / "data", order_lines=[line(1), line(70_000)])
        ),
        warehouse,
    )
    files_before = list_data_files(warehouse.path("stg_order_lines/block=0"))
    fetch_spy = Mock(wraps=unloaded_lines)
    monkeypatch.setattr("tillhouse.plans.refresh.unloaded_lines", fetch_spy)

    assert refresh(
        warehouse, make_changes_df(spark, [make_change(1, 70_000, sales=1.0)])
    ).passed
    assert fetch_spy.call_count == 1
    assert list_data_files(warehouse.path("stg_order_lines/block=0")) == files_before
    assert_same_rows(
        warehouse.read("fact_sales").select("row_id", "sales"),
        [(1, 10.0), (70_000, 1.0)],
    )


def test_diff_distinguishes_value_changes_from_surrogate_key_changes(
    command, spark, tmp_path, capsys
):
    old = [line(1), line(2), line(3, sales=0.0), line(4, postal_code=None)]
    new = [
        line(2, customer_id="C0"),
        line(3, sales=-0.001),
        line(4, postal_code=None),
        line(5),
    ]
    for name, rows in (("old", old), ("new", new)):
        write_through(
            MART, Warehouse(spark, f"{tmp_path}/{name}"), make_lines_df(spark, rows)
        )
    assert command(f"diff {tmp_path}/old {tmp_path}/new --output {tmp_path}/old") == 1
    assert command(f"diff {tmp_path}/old {tmp_path}/new --output {tmp_path}/rows") == 0
    assert "|fact_sales|1|1|1|2|0|" in capsys.readouterr().out.replace(" ", "")
    diff_output = Warehouse(spark, f"{tmp_path}/rows")
    assert_same_rows(
        diff_output.read("fact_sales"), [(1, "removed"), (2, "changed"), (5, "added")]
    )
    assert diff_output.read("dim_location").isEmpty()


def test_cli_pipeline_from_csv_to_dashboard(
    command, spark, warehouse, tmp_path, capsys
):
    rows = [line(1), line(1), line(2, sales=5.25), line(3, region="west", city=None)]
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text("\n".join([HEADER, *map(record, rows), "cut,off"]))
    report_command = f"report {warehouse.root} --start 2023-01-01 --end 2023-12-31 --regions East --categories Stationery"

    assert command(f"build {warehouse.root} --csv {csv_path}") == 1
    assert command(report_command) == 1
    assert "region fails accepted_values" in capsys.readouterr().err

    assert command(f"build {warehouse.root} --csv {csv_path} --quarantine") == 0
    assert warehouse.read("rejected_records").first().line_text == "cut,off"
    quarantined_df = warehouse.read(QUARANTINE_TABLE).select("row_id", "reasons")
    assert_same_rows(quarantined_df, [(3, ["region:accepted_values", "city:not_null"])])

    changes = [
        make_change(1, 4, order_date=date(2023, 6, 1), sales=100.0),
        make_change(2, 1, sales=None),
    ]
    feed_dir = write_tables(tmp_path / "feed", order_changes=changes)
    assert command(f"load {warehouse.root} --data {feed_dir} --quarantine") == 0
    assert_same_rows(
        warehouse.read("quarantined_changes").select("change_id", "reasons"),
        [(2, ["sales:not_null"])],
    )
    for command_line in (report_command, f"report {warehouse.root}"):
        capsys.readouterr()
        assert command(command_line) == 0
        assert capsys.readouterr().out.count("115.25") == 6

    warehouse.replace("dim_ship_mode", spark.range(7, 8).toDF("ship_mode_key"))
    assert command(f"check {warehouse.root}") == 1
    assert "ship_mode_key fails relationships 3 times" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs_by_name(command, spark, small_dir, tmp_path, capsys):
    assert command("jobs") == 0
    assert "column_profile" in capsys.readouterr().out
    assert (
        command(f"run column_profile --data {small_dir} --output {tmp_path}/profile")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 18


def test_cli_reports_missing_input(command, tmp_path, capsys):
    assert command(f"run column_profile --data {tmp_path}") == 1
    assert "no input at" in capsys.readouterr().err
