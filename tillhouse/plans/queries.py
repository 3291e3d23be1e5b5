"""Jobs that build a warehouse from the export in a data directory. Each returns one row per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.incremental.lines import apply_changes
from tillhouse.incremental.star import stage_for_incremental_loads
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.plans.build import build, build_with_quarantine
from tillhouse.plans.diff import compare_warehouses
from tillhouse.plans.refresh import refresh
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_order_changes
from tillhouse.warehouse.layers import MART, write_through
from tillhouse.warehouse.staging import stage_export


def warehouse_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from all staged order lines, stopping at the first layer that fails a check."""
    return build(
        stage_export(spark, data_dir), Warehouse.for_job(spark, "warehouse")
    ).tables(spark)


def warehouse_build_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse that passes every check by quarantining invalid order lines."""
    report = build_with_quarantine(
        stage_export(spark, data_dir), Warehouse.for_job(spark, "warehouse")
    )
    report.raise_on_failure()
    return report.tables(spark).drop("status")


def warehouse_refresh_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and then load the change feed, both with quarantine. Report row counts before and after."""
    warehouse = Warehouse.for_job(spark, "warehouse_refresh_gated")
    build_report = build_with_quarantine(
        stage_for_incremental_loads(spark, data_dir), warehouse
    )
    build_report.raise_on_failure()
    refresh_report = refresh(
        warehouse, read_order_changes(spark, data_dir), quarantine=True
    )
    refresh_report.raise_on_failure()

    old_counts_df = build_report.tables(spark).select(
        "table_name", col("row_count").alias("old_row_count")
    )
    joined_df = (
        refresh_report.tables(spark)
        .join(old_counts_df, "table_name", "left")
        .fillna(0, ["old_row_count"])
    )
    return joined_df.select(
        "table_name", "old_row_count", "row_count", "failed_checks", "total_sales"
    )


def warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that a rebuild with the change feed would add, remove, change or renumber."""
    old, new, output = (
        Warehouse.for_job(spark, f"warehouse_diff_{suffix}")
        for suffix in ("old", "new", "rows")
    )
    staged_df = stage_export(spark, data_dir).for_rereading()
    inputs = {
        old: staged_df,
        new: apply_changes(staged_df, read_order_changes(spark, data_dir)),
    }
    run_concurrently(
        spark,
        {
            target.root: partial(write_through, MART, target, df)
            for target, df in inputs.items()
        },
    )
    return compare_warehouses(old, new, output)
