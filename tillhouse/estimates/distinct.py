"""Approximate distinct order and customer counts using HyperLogLog (HLL) sketches.

Exact distinct counts are not additive, so each new query must rescan the fact table. Sketches are
mergeable, so one stored summary can be rolled up over any combination of its cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.reports.saved import CELL_KEYS, match_cells_to_filters
from tillhouse.reports.selection import is_complete_filter
from tillhouse.warehouse.sales import Sales

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14


def daily_summary(sales: Sales) -> DataFrame:
    """Aggregate line counts, sales and HLL sketches per order date, region and category."""
    return _build_sketch_summary(sales, CELL_KEYS)


def monthly_summary(sales: Sales) -> DataFrame:
    """Aggregate line counts, sales and HLL sketches per order month, region and category."""
    return _build_sketch_summary(
        sales, [month_start("order_date").alias("month"), "region", "category"]
    )


def estimate_region_category_counts(summary_df: DataFrame) -> DataFrame:
    """Estimate distinct counts from a monthly summary. Rows with a null `month` roll up all months."""
    group_cols = ["month", "region", "category"]
    return summary_df.groupingSets([group_cols, group_cols[1:]], *group_cols).agg(
        F.sum("lines").alias("lines"), *_hll_estimate_columns()
    )


def estimate_filter_kpis(summary_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute exact sales and approximate counts for each complete filter using only a stored daily summary."""
    kpis_df = (
        match_cells_to_filters(summary_df, filters_df)
        .groupBy("filter_id")
        .agg(total().alias("total_sales"), *_hll_estimate_columns())
    )
    complete_filters_df = filters_df.filter(is_complete_filter()).select("filter_id")
    return complete_filters_df.join(kpis_df, "filter_id", "left").fillna(
        0, ["approx_orders", "approx_customers"]
    )


def _build_sketch_summary(
    sales: Sales, group_cols: Sequence[Column | str]
) -> DataFrame:
    return (
        sales.located_lines(*CELL_KEYS, "order_id", "customer_key", "sales")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("lines"),
            total().alias("sales"),
            hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def _hll_estimate_columns() -> list[Column]:
    sketch_cols = ("orders", "customers")
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in sketch_cols
    ]
