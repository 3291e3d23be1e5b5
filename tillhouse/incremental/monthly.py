"""Restatement of the monthly mart for late-arriving and corrected order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col

from tillhouse.functions.columns import so_far
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total, to_cents
from tillhouse.incremental.lines import LineTable
from tillhouse.sources.loads import atomic_load
from tillhouse.sources.storage import Warehouse, collect_partition_values
from tillhouse.warehouse.fact import REQUIRED_FACT_COLUMNS, has_required_fact_fields
from tillhouse.warehouse.marts import compute_monthly_totals, with_monthly_trend

MART_TABLE = "mart_monthly_sales"
RESTATEMENT_TABLE = "monthly_sales_restatement"
MART_LINES = LineTable(
    "monthly_sales_lines", ("row_id", "order_id", *REQUIRED_FACT_COLUMNS, "sales")
)


def initialise_mart(warehouse: Warehouse, export: DataFrame) -> None:
    """Build the monthly mart from the raw export, along with the line table used for restatements."""
    MART_LINES.start_from(warehouse, export)
    facts = MART_LINES.read(warehouse).filter(has_required_fact_fields())
    warehouse.replace(MART_TABLE, with_monthly_trend(compute_monthly_totals(facts)))


def restate_mart(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply changes to the mart and return each month's metrics before and after.

    Distinct order counts are not additive, so every month that contains a changed line's old or new
    version is recomputed. Running totals and growth are derived from the monthly rows.
    """
    with atomic_load(warehouse) as load:
        old = warehouse.read(MART_TABLE).select("month", "total_sales", "total_orders")
        merge_result = MART_LINES.merge(load, changes)
        month = month_start("order_date")
        changed_lines = merge_result.before.unionByName(merge_result.after).filter(
            has_required_fact_fields()
        )
        months = collect_partition_values(
            changed_lines.withColumn("month", month), "month"
        )

        # The plain lower bound is pushed down to the scan, which uses file statistics to skip older files.
        is_affected = month.isin(months) & (
            col("order_date") >= min(months, default=None)
        )
        recomputed = compute_monthly_totals(
            merge_result.table.filter(has_required_fact_fields() & is_affected)
        )
        new = load.replace(
            MART_TABLE,
            with_monthly_trend(old.filter(~old.month.isin(months)).union(recomputed)),
        )
        load.replace(RESTATEMENT_TABLE, _compare_months(old, new.select(*old.columns)))
    return warehouse.read(RESTATEMENT_TABLE)


def _compare_months(old: DataFrame, new: DataFrame) -> DataFrame:
    joined = old.toDF("month", "old_sales", "old_orders").join(
        new.toDF("month", "new_sales", "new_orders"), "month", "full"
    )
    same_sales = to_cents("old_sales").eqNullSafe(to_cents("new_sales"))
    return joined.fillna(0, ["old_orders", "new_orders"]).select(
        "month",
        "old_sales",
        "new_sales",
        "old_orders",
        "new_orders",
        total("new_sales", so_far(Window.orderBy("month"))).alias("cumulative_sales"),
        (~same_sales | (col("old_orders") != col("new_orders"))).alias("restated"),
    )
