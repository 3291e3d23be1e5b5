"""Compute reports for all saved filters in one batch.

A filter always selects whole (order date, region, category) cells, so filters are joined to the
pre-aggregated cells instead of the fact rows. Sums are rolled up from the cell totals. For exact
distinct counts and product rankings, each fact row is tagged with a bitmask of the filters that
match its cell, up to 64 per `page`. An order matching forty filters is then shuffled once instead
of forty times.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    count_if,
    explode,
    getbit,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import explode_records, single_bit_mask
from tillhouse.functions.money import total
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.reports import panels
from tillhouse.reports.selection import is_complete_filter
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.sales import Sales

CELL_KEYS = ("order_date", "region", "category")
PAGE_SIZE = 64
KPI_TABLE = "report_kpis"


def match_cells_to_filters(cells: DataFrame, filters: DataFrame) -> DataFrame:
    """Join the materialized cells to the filters, returning one row per cell and matching `filter_id`."""
    exploded_filters = (
        filters.filter(is_complete_filter())
        .withColumn("region", explode(array_distinct("regions")))
        .withColumn("category", explode(array_distinct("categories")))
        .select("filter_id", "region", "category", "start_date", "end_date")
    )
    matched_df = lookup_join(cells, exploded_filters, ["region", "category"]).filter(
        "order_date between start_date and end_date"
    )
    return matched_df.select("filter_id", *cells.columns)


class SavedReports:
    """Dashboard panels for a table of saved filters. Each panel has `filter_id` as its first column."""

    def __init__(self, sales: Sales, filters: DataFrame):
        lines = sales.located_lines(
            *CELL_KEYS, "order_id", "customer_key", "product_name", "sales"
        )
        cells = materialize(lines.groupBy(*CELL_KEYS).agg(total().alias("sales")))
        self._filters = filters
        self._cells = match_cells_to_filters(cells, filters)

        bit_index = pmod("filter_id", lit(PAGE_SIZE))
        by_cell_page = self._cells.groupBy(
            *CELL_KEYS, (col("filter_id") - bit_index).alias("page")
        )
        self._lines = lookup_join(
            lines,
            materialize(
                by_cell_page.agg(bit_or(single_bit_mask(bit_index)).alias("mask"))
            ),
            CELL_KEYS,
        )

    def kpis(self) -> DataFrame:
        """Return one KPI row per filter. Incomplete filters have status `invalid` and null metrics."""
        count_columns = {"total_orders": "order_id", "total_customers": "customer_key"}
        exploded_ids = explode_records(
            {"measure": lit(index), "id": col(name).cast("string")}
            for index, name in enumerate(count_columns.values())
        )
        counts_by_mask = (
            self._lines.select("page", "mask", exploded_ids)
            .filter(isnotnull("id"))
            .groupBy("page", "measure", "id")
            .agg(bit_or("mask").alias("mask"))
            .groupBy("page", "mask")
            .agg(
                *[
                    count_if(col("measure") == index).alias(name)
                    for index, name in enumerate(count_columns)
                ]
            )
        )
        distinct_counts = (
            _explode_filter_mask(counts_by_mask)
            .groupBy("filter_id")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
        )
        sales_totals = self._cells.groupBy("filter_id").agg(
            total().alias("total_sales")
        )
        metrics_df = self._filters.join(
            sales_totals.join(distinct_counts, "filter_id"), "filter_id", "left"
        ).select(
            "filter_id",
            when(is_complete_filter(), "ok").otherwise("invalid").alias("status"),
            "total_sales",
            *[
                when(is_complete_filter(), zeroifnull(name)).alias(name)
                for name in count_columns
            ],
        )
        return panels.with_avg_order_value(metrics_df)

    def monthly_trend(self) -> DataFrame:
        return panels.compute_monthly_trend(self._cells, per=["filter_id"])

    def region_category(self) -> DataFrame:
        return panels.compute_region_category_sales(self._cells, per=["filter_id"])

    def top_products(self) -> DataFrame:
        """Return the top products per filter. Totals stay in one array per product and page until ranking."""
        filter_totals = array(
            *[total(when(_is_bit_set(lit(i)), col("sales"))) for i in range(PAGE_SIZE)]
        )
        product_sales = self._lines.groupBy("page", "product_name", "category")
        product_sales = _explode_filter_mask(
            product_sales.agg(bit_or("mask").alias("mask"), filter_totals.alias("sums"))
        )
        return panels.rank_top_products(
            product_sales.withColumn("total_sales", col("sums")[col("bit")]),
            ["filter_id"],
        )


def refresh_dashboard(
    sales: Sales, filters: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write all four panels for every saved filter to the warehouse and return the KPIs."""
    with scratch_scope(warehouse.spark):
        reports = SavedReports(sales, filters)
        tables = {
            KPI_TABLE: reports.kpis(),
            "report_monthly_trend": reports.monthly_trend(),
            "report_region_category": reports.region_category(),
            "report_top_products": reports.top_products(),
        }
        write_tasks = {
            table: partial(warehouse.replace, table, df) for table, df in tables.items()
        }
        return run_concurrently(warehouse.spark, write_tasks)[KPI_TABLE]


def _explode_filter_mask(df: DataFrame) -> DataFrame:
    """Explode `mask` into one row per set bit, adding the `bit` index and its `filter_id`."""
    exploded_df = df.withColumn(
        "bit", explode(sequence(lit(0), lit(PAGE_SIZE - 1)))
    ).filter(_is_bit_set(col("bit")))
    return exploded_df.withColumn("filter_id", col("page") + col("bit"))


def _is_bit_set(bit_index: Column) -> Column:
    return getbit("mask", bit_index) == 1
