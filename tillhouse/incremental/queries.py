"""Job entry points that build a table from a data directory's export, then apply the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import monthly
from tillhouse.incremental.dimensions import upsert_members
from tillhouse.incremental.history import build_line_history
from tillhouse.incremental.lines import LineTable, batch_by_arrival
from tillhouse.incremental.star import load_changes, stage_for_incremental_loads
from tillhouse.sources.loads import atomic_load
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_order_changes, read_order_lines
from tillhouse.warehouse import layers
from tillhouse.warehouse.dimensions import CUSTOMER
from tillhouse.warehouse.fact import FACT_COLUMNS, FACT_TABLE
from tillhouse.warehouse.staging import STAGING_TABLE, read_staged_lines, stage_export


def staging_merge_changes(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge the change feed into the staging table in batches by arrival time, and return the table."""
    warehouse = Warehouse.for_job(spark, "staging_merge_changes")
    staging = LineTable(STAGING_TABLE, (*LINE_COLUMNS, "origin"))
    staging.start_from(warehouse, read_order_lines(spark, data_dir))
    for changes in batch_by_arrival(read_order_changes(spark, data_dir), num_batches):
        with atomic_load(warehouse) as load:
            staging.merge(load, changes)
    return staging.read(warehouse)


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new customers, names and segments from the change feed into the customer dimension."""
    warehouse = Warehouse.for_job(spark, "dim_customer_upsert")
    staged = read_staged_lines(spark, data_dir, through="segment").filter(
        "customer_id is not null"
    )
    warehouse.replace(CUSTOMER.table, CUSTOMER.build(staged))
    return upsert_members(warehouse, CUSTOMER, read_order_changes(spark, data_dir))


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed into the star schema, preserving existing keys, and return the fact table."""
    warehouse = Warehouse.for_job(spark, "fact_incremental_load")
    layers.write_through(
        layers.FACT, warehouse, stage_for_incremental_loads(spark, data_dir).lines()
    )
    load_changes(warehouse, read_order_changes(spark, data_dir))
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS)


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and orders before and after applying late-arriving and corrected lines."""
    warehouse = Warehouse.for_job(spark, "monthly_sales_restatement")
    monthly.initialise_mart(warehouse, read_order_lines(spark, data_dir))
    return monthly.restate_mart(warehouse, read_order_changes(spark, data_dir))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each order line, with its validity interval."""
    with scratch_scope(spark):
        history = build_line_history(
            stage_export(spark, data_dir).for_rereading(),
            read_order_changes(spark, data_dir),
        )
        return Warehouse.for_job(spark, "tables").replace("order_line_history", history)
