"""Jobs that run data quality checks and audits on a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import (
    consistency,
    drift,
    profiling,
    reconciliation,
    repair,
    rules,
)
from tillhouse.quality.checks import run_checks
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_order_changes, read_order_lines
from tillhouse.warehouse import layers
from tillhouse.warehouse.staging import (
    STAGING_TABLE,
    read_staged_lines,
    read_staging,
    stage_export,
)


def checks_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven checks on the staged order lines."""
    return run_checks(
        {STAGING_TABLE: read_staged_lines(spark, data_dir)}, rules.STAGING_CHECKS
    )


def checks_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension and fact tables and run their 31 key and referential integrity checks."""
    warehouse = Warehouse.for_job(spark, "checks_star")
    star_tables = layers.write_through(
        layers.FACT, warehouse, stage_export(spark, data_dir).lines()
    )
    return run_checks(star_tables, rules.STAR_CHECKS)


def checks_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts and run their nine checks."""
    marts = layers.write_marts_only(
        Warehouse.for_job(spark, "checks_marts"), read_staging(spark, data_dir)
    )
    return run_checks(marts, rules.MART_CHECKS)


def duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate row ids in the export and the columns that differ between their rows."""
    return profiling.find_duplicate_keys(read_order_lines(spark, data_dir), "row_id")


def unaccepted_values(
    spark: SparkSession,
    data_dir: str,
    accepted: Mapping[str, Iterable[str]] = rules.ACCEPTED,
) -> DataFrame:
    """Report values that fail accepted-values checks, with their line counts and sales totals."""
    return profiling.find_unaccepted_values(
        read_staged_lines(spark, data_dir), accepted
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every export column for nulls, distinct and duplicate values, padding and length."""
    return profiling.profile_columns(read_order_lines(spark, data_dir))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with sales above twenty times their product's median."""
    return profiling.find_sales_outliers(
        read_staging(spark, data_dir).for_rereading("row_id", "product_id", "sales")
    )


def orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values referenced by the change feed but missing from the export's dimensions."""
    staged_df = read_staged_lines(spark, data_dir, through="product_id")
    return consistency.find_unknown_members(
        staged_df, read_order_changes(spark, data_dir)
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with conflicting names, segments or categories."""
    return consistency.find_conflicting_attributes(
        read_staged_lines(spark, data_dir, through="product_name")
    )


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines differ in customer, order date or ship mode."""
    return consistency.find_inconsistent_orders(read_staging(spark, data_dir))


def resubmitted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate lines with different row ids, which staging cannot deduplicate."""
    return consistency.find_duplicate_entries(read_staged_lines(spark, data_dir))


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in ship mode, segment, region and category against the preceding 12 months."""
    return drift.compute_distribution_drift(
        read_staged_lines(spark, data_dir, through="category"),
        [*rules.ACCEPTED, "category"],
    )


def lost_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged lines dropped from the fact table or the regional marts, with the reason."""
    return reconciliation.find_dropped_lines(read_staged_lines(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly lines, orders and sales across the export, staging, fact table and regional marts."""
    return reconciliation.reconcile_layers(
        read_order_lines(spark, data_dir), read_staged_lines(spark, data_dir)
    )


def location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with missing location fields or an invalid region, repaired using their postal code."""
    return repair.repair_locations(read_staged_lines(spark, data_dir, through="region"))
