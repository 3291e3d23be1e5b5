"""Entry points that stream all available changes from a data directory and return the job's output table.

When `spark.tillhouse.outputDir` is set, a rerun processes only new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import (
    read_order_changes,
    read_order_lines,
    stream_order_changes,
)
from tillhouse.streaming.feed import ChangeLog, WindowedFeedMetrics, QualityMonitor
from tillhouse.streaming.keys import KeyLookup
from tillhouse.streaming.shipping import ShipConfirmations
from tillhouse.streaming.staging import StagingUpsert
from tillhouse.streaming.totals import CustomerMeasures, RegionMonthlySales
from tillhouse.warehouse.dimensions import Dimension
from tillhouse.warehouse.staging import Staging, read_staging


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated changes with their received date and ingestion lag in seconds."""
    job = ChangeLog(Warehouse.for_job(spark, "stream_change_log"))
    return job.catch_up(stream_order_changes(spark, data_dir)).select(
        "change_id",
        "row_id",
        "changed_at",
        "is_deleted",
        "order_id",
        "sales",
        "received_date",
        "lag_seconds",
    )


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged export with all inserts, updates and deletes applied."""
    job = StagingUpsert(Warehouse.for_job(spark, "stream_staging_upsert"))
    if not job.warehouse.has(job.LINES.name):
        job.LINES.start_from(job.warehouse, read_order_lines(spark, data_dir))
    return job.catch_up(stream_order_changes(spark, data_dir))


def stream_region_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales per month and region for the export and all subsequent changes."""
    job = RegionMonthlySales(Warehouse.for_job(spark, "stream_region_monthly_sales"))
    if not job.warehouse.has(job.TABLE.name):
        job.start_from(read_order_lines(spark, data_dir))
    return job.catch_up(stream_order_changes(spark, data_dir))


def stream_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's line count, order count, spend and last order date from the feed's current lines."""
    warehouse = Warehouse.for_job(spark, "stream_customer_measures")
    job = CustomerMeasures(
        warehouse, expected_lines=read_order_changes(spark, data_dir).count()
    )
    return job.catch_up(stream_order_changes(spark, data_dir))


def stream_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change counts, sales and late arrivals per region in one-hour windows sliding every 15 minutes."""
    job = WindowedFeedMetrics(Warehouse.for_job(spark, "stream_intake_windows"))
    return job.catch_up(stream_order_changes(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of checked and failed changes per received date and quality check."""
    job = QualityMonitor(Warehouse.for_job(spark, "stream_quality_monitor"))
    return job.catch_up(stream_order_changes(spark, data_dir))


def stream_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming lines with surrogate keys from the export's dimensions and a matched or parked status."""
    warehouse = Warehouse.for_job(spark, "stream_key_lookup")
    if not all(warehouse.has(dimension.table) for dimension in KeyLookup.DIMENSIONS):
        _write_dimension_keys(
            warehouse, read_staging(spark, data_dir, through="product_id")
        )
    return KeyLookup(warehouse, star=warehouse).catch_up(
        stream_order_changes(spark, data_dir)
    )


def stream_ship_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of lines created without a ship date: shipped, cancelled, waiting, or overdue after a week."""
    job = ShipConfirmations(Warehouse.for_job(spark, "stream_ship_confirmations"))
    return job.catch_up(stream_order_changes(spark, data_dir))


def _write_dimension_keys(warehouse: Warehouse, staging: Staging) -> None:
    with scratch_scope(warehouse.spark):
        staged_keys = staging.for_rereading(
            *[dimension.identity[0] for dimension in KeyLookup.DIMENSIONS]
        )

        def write_dimension(dimension: Dimension) -> None:
            warehouse.replace(dimension.table, dimension.build(staged_keys))

        run_concurrently(
            warehouse.spark,
            {d.table: partial(write_dimension, d) for d in KeyLookup.DIMENSIONS},
        )
