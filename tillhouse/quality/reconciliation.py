"""Reconcile order lines and sales totals between the export and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, isnull, lit, when

from tillhouse.functions.columns import names_where, explode_records
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.warehouse.fact import (
    REQUIRED_FACT_COLUMNS,
    REQUIRED_LOCATION_COLUMNS,
    has_required_fact_fields,
    has_required_location_fields,
)


def find_dropped_lines(staged_df: DataFrame) -> DataFrame:
    """Find staged lines dropped from the fact table or regional marts, listing the required columns that are null."""
    null_columns = names_where(
        {
            name: isnull(name)
            for name in (*REQUIRED_FACT_COLUMNS, *REQUIRED_LOCATION_COLUMNS)
        }
    )
    return staged_df.filter(
        ~(has_required_fact_fields() & has_required_location_fields())
    ).select(
        "row_id",
        "order_id",
        when(has_required_fact_fields(), "regional_marts")
        .otherwise("fact")
        .alias("lost_from"),
        array_join(null_columns, ",").alias("null_columns"),
        "sales",
    )


def reconcile_layers(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Aggregate lines, orders and sales per order month for the raw, staged, fact and regional layers.

    Layers stay as columns until the final unpivot, so each order is shuffled once rather than once per layer.
    """
    layers = ("raw", "staged", "fact", "regional")
    line_columns = [month_start("order_date").alias("month"), "order_id", "sales"]
    last_layer = (
        when(~has_required_fact_fields(), 1)
        .when(~has_required_location_fields(), 2)
        .otherwise(3)
    )
    lines_df = raw_df.select(*line_columns, lit(0).alias("reaches")).union(
        staged_df.select(*line_columns, last_layer)
    )

    order_aggs, month_aggs = [], []
    for index, layer in enumerate(layers):
        in_layer = col("reaches") >= index if index else col("reaches") == 0
        lines_col, orders_col, sales_col = (
            f"{layer}_{name}" for name in ("lines", "total_orders", "total_sales")
        )
        order_aggs += [
            count_if(in_layer).alias(lines_col),
            total(when(in_layer, col("sales"))).alias(sales_col),
        ]
        month_aggs += [
            F.sum(lines_col).alias(lines_col),
            count(when(col(lines_col) > 0, col("order_id"))).alias(orders_col),
            total(sales_col).alias(sales_col),
        ]
    monthly_df = (
        lines_df.groupBy("month", "order_id")
        .agg(*order_aggs)
        .groupBy("month")
        .agg(*month_aggs)
    )

    layer_records = explode_records(
        {"layer": lit(layer), "month": col("month")}
        | {
            name: col(f"{layer}_{name}")
            for name in ("lines", "total_orders", "total_sales")
        }
        for layer in layers
    )
    return monthly_df.select(layer_records).filter("lines > 0")
