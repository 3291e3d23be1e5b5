"""Test that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from __future__ import annotations

from datetime import date

import pytest

from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import list_data_files, stop_at
from tests.samples import HEADER, make_change, make_changes_df, line, record
from tillhouse.ingest.deliveries import REJECTED_TABLE, stream_csv_lines
from tillhouse.sources.storage import OUTPUT_DIR_CONF, Warehouse
from tillhouse.sources.tables import BATCH_BYTES_CONF, stream_order_changes
from tillhouse.streaming import queries, sql
from tillhouse.streaming.feed import ChangeLog, QualityMonitor
from tillhouse.streaming.shipping import ShipConfirmations
from tillhouse.streaming.staging import CsvStaging
from tillhouse.streaming.totals import CustomerMeasures, RegionMonthlySales


def crash_before_checkpoint():
    """Simulate a crash after a batch's tables are written, before the load is marked complete or Spark checkpoints."""
    return stop_at(
        Warehouse,
        "write_note",
        when=lambda table, name, content: (name, content) == ("steps", {}),
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.stream_staging_upsert,
        queries.stream_region_monthly_sales,
        queries.stream_customer_measures,
        queries.stream_intake_windows,
        queries.stream_quality_monitor,
        queries.stream_key_lookup,
        queries.stream_ship_confirmations,
    ],
)
def test_out_of_order_feed_matches_sql_after_crash_recovery(
    spark, configure, tmp_path, job
):
    configure(OUTPUT_DIR_CONF, str(tmp_path / "output"))
    tables = samples.make_edge_case_tables()
    samples.write_table(
        tmp_path / "order_lines.parquet", "order_lines", tables["order_lines"]
    )
    feed_dir = tmp_path / "order_changes.parquet"
    changes = tables["order_changes"]

    samples.write_table(feed_dir / "first.parquet", "order_changes", changes[:200])
    with crash_before_checkpoint():
        job(spark, str(tmp_path))
    samples.write_table(feed_dir / "second.parquet", "order_changes", changes[150:])
    assert_matches_sql(
        job(spark, str(tmp_path)), getattr(sql, job.__name__.upper()), str(tmp_path)
    )


def test_running_change_log_ingests_files_on_arrival(
    spark, warehouse, configure, tmp_path
):
    configure(BATCH_BYTES_CONF, "1")
    batches = [
        [make_change(1, 1), make_change(1, 1)],
        [make_change(2, 1, hour=24)],
        [make_change(1, 1), make_change(3, 2)],
    ]
    feed_dir = tmp_path / "order_changes.parquet"
    feed_dir.mkdir()
    change_log = ChangeLog(warehouse)
    assert change_log.catch_up(stream_order_changes(spark, str(tmp_path))).isEmpty()

    query = change_log.start(
        stream_order_changes(spark, str(tmp_path)), every="100 milliseconds"
    )
    try:
        for index, changes in enumerate(batches):
            samples.write_table(tmp_path / "in_transit", "order_changes", changes)
            (tmp_path / "in_transit").rename(feed_dir / f"{index}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    logged_df = change_log.catch_up(stream_order_changes(spark, str(tmp_path)))
    assert_same_rows(logged_df.select("change_id"), [(1,), (2,), (3,)])
    assert {file.split("/")[-2] for file in logged_df.inputFiles()} == {
        f"received_date=2025-03-0{day}" for day in (8, 9)
    }


def test_invalid_changes_are_quarantined_once_with_reasons(spark, warehouse):
    batch_df = make_changes_df(
        spark, [make_change(1, 1), make_change(2, 2, sales=None, region="west")]
    )
    for _ in range(2):
        QualityMonitor(warehouse).apply(batch_df)
    quarantined_df = warehouse.read(QualityMonitor.QUARANTINE).select(
        "change_id", "reasons"
    )
    assert_same_rows(
        quarantined_df, [(2, ["sales:not_null", "region:accepted_values"])]
    )


@pytest.mark.parametrize(
    "kind, expected",
    [
        (RegionMonthlySales, (date(2023, 1, 1), "West", 1, None)),
        (CustomerMeasures, ("C2", 1, 1, None, date(2023, 1, 5))),
    ],
)
def test_aggregates_retract_updated_and_deleted_rows(spark, warehouse, kind, expected):
    job = kind(warehouse)
    other_keys = {"region": "West", "customer_id": "C2"}
    job.apply(
        make_changes_df(spark, [make_change(1, 1), make_change(2, 2, **other_keys)])
    )
    update = make_change(3, 1, order_date=date(2023, 1, 5), sales=None, **other_keys)
    job.apply(make_changes_df(spark, [update, make_change(4, 2, is_deleted=True)]))
    assert_same_rows(job.result(), [expected])


def test_single_customer_change_rewrites_one_partition_per_table(spark, warehouse):
    job = CustomerMeasures(
        warehouse, expected_lines=5 * CustomerMeasures.LINES_PER_BLOCK
    )
    job.apply(
        make_changes_df(
            spark, [make_change(i, i, customer_id=f"C{i % 20}") for i in range(40)]
        )
    )
    files_by_table = {
        table: list_data_files(warehouse.path(table.name))
        for table in (job.orders, job.measures)
    }
    job.apply(make_changes_df(spark, [make_change(99, 27, is_deleted=True)]))
    for table, before in files_by_table.items():
        assert (
            len(
                {
                    file.parent
                    for file in before ^ list_data_files(warehouse.path(table.name))
                }
            )
            == 1
            < len(before)
        )
    assert_same_rows(
        job.result().filter("lines != 2"), [("C7", 1, 1, 10.0, date(2023, 1, 10))]
    )


def test_unshipped_line_becomes_overdue_until_late_confirmation_arrives(
    spark, warehouse
):
    job = ShipConfirmations(warehouse)
    for changes, status in [
        (
            [make_change(1, 1, ship_date=None), make_change(2, 900_000, hour=168)],
            "waiting",
        ),
        ([make_change(3, 900_000, hour=168.001)], "overdue"),
        ([make_change(4, 1, hour=168)], "shipped"),
    ]:
        job.apply(make_changes_df(spark, changes))
        assert_same_rows(job.result().select("row_id", "status"), [(1, status)])


def test_incremental_csv_staging_matches_single_batch_result(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_csv(filename, *csv_lines):
        (landing_dir / filename).write_text("\n".join([HEADER, *csv_lines]))
        return CsvStaging(warehouse).catch_up(stream_csv_lines(spark, str(landing_dir)))

    # The truncated record is synthetic test data.
    with crash_before_checkpoint():
        ingest_csv(
            "a.csv",
            record(line(1, customer_name=" Zed")),
            record(line(2, sales=9.0)),
            "cut,off",
            "cut,off",
        )
    staged_df = ingest_csv(
        "b.csv",
        record(line(1, customer_name="Abe")),
        record(line(2, sales=8.0)),
        record(line(2, sales=9.0)),
    )

    assert_same_rows(
        staged_df, [line(1, customer_name="Zed").values(), line(2, sales=8.0).values()]
    )
    assert_same_rows(
        warehouse.read(REJECTED_TABLE).select("line_text", "copies"), [("cut,off", 2)]
    )
