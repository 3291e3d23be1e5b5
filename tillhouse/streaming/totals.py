"""Streaming jobs that maintain aggregates as lines are updated, moved between groups or deleted.

Each job stores the columns it needs from every line, so a change can retract the previous values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, when

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.incremental.lines import LineTable, LineMergeResult
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.loads import KeyedTable, atomic_load
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Warehouse
from tillhouse.streaming.job import StreamJob, add_to_totals


class RegionMonthlySales(StreamJob):
    """Maintains line counts and sales per order month and region. A change retracts the line's previous values."""

    LINES = LineTable(
        "region_monthly_lines", ("row_id", "order_date", "region", "sales")
    )
    TABLE = KeyedTable(
        "region_monthly_sales",
        keys=("month", "region"),
        position="year(month)",
        width=4,
    )

    def start_from(self, export: DataFrame) -> None:
        """Seed the stored lines and totals from the raw export."""
        self.LINES.start_from(self.warehouse, export)
        totals = _compute_signed_measures(
            self.LINES.read(self.warehouse), 1, _order_month(), "region"
        )
        self.TABLE.create(self.warehouse, totals.filter(all_not_null(*self.TABLE.keys)))

    def apply(self, batch: DataFrame) -> None:
        with atomic_load(self.warehouse) as load:
            deltas = _compute_deltas(
                self.LINES.merge(load, batch), _order_month(), "region"
            )
            add_to_totals(
                load,
                self.TABLE,
                deltas.filter(all_not_null(*self.TABLE.keys)),
                "lines",
                ["total_sales"],
            )

    def result(self) -> DataFrame:
        return self.TABLE.read(self.warehouse).select(
            "month", "region", "lines", _total_sales_or_null().alias("total_sales")
        )


class CustomerMeasures(StreamJob):
    """Maintains each customer's line count, distinct order count, spend and last order date.

    Distinct counts and max dates cannot be retracted by subtraction. Deltas are therefore applied
    to totals per customer, order and day, and measures for the customers affected by a batch are
    recomputed from those. Both tables are hash-partitioned into blocks by customer, with the block
    count derived from `expected_lines` at table creation. A batch reads only the affected blocks.
    """

    LINES = LineTable(
        "customer_lines", ("row_id", "customer_id", "order_id", "order_date", "sales")
    )
    LINES_PER_BLOCK = 65_536
    MAX_BLOCKS = 65_536

    def __init__(self, warehouse: Warehouse, expected_lines: int = 0):
        super().__init__(warehouse)
        num_blocks = min(expected_lines // self.LINES_PER_BLOCK + 1, self.MAX_BLOCKS)
        make_customer_table = partial(
            KeyedTable, position="xxhash64(customer_id)", width=1, blocks=num_blocks
        )
        self.orders = make_customer_table(
            "customer_orders", keys=("customer_id", "order_id", "order_date")
        )
        self.measures = make_customer_table("customer_measures", keys=("customer_id",))

    def apply(self, batch: DataFrame) -> None:
        with atomic_load(self.warehouse) as load:
            merge_result = self.LINES.merge(load, batch)
            deltas = materialize(
                _compute_deltas(merge_result, *self.orders.keys).filter(
                    all_not_null("customer_id")
                )
            )
            add_to_totals(load, self.orders, deltas, "lines", amounts=["total_sales"])

            affected_customers = materialize(deltas.select("customer_id").distinct())
            customer_orders = lookup_join(
                load.written(self.orders.name),
                affected_customers,
                "customer_id",
                "semi",
            )
            measures = customer_orders.groupBy("customer_id").agg(
                F.sum("lines").alias("lines"),
                countDistinct("order_id").alias("frequency"),
                total(_total_sales_or_null()).alias("monetary"),
                F.max("order_date").alias("last_order_date"),
            )
            load.replace_keys(self.measures, affected_customers, measures)

    def result(self) -> DataFrame:
        return self.measures.read(self.warehouse)


def _compute_deltas(merge_result: LineMergeResult, *keys: Column | str) -> DataFrame:
    return _compute_signed_measures(merge_result.after, 1, *keys).union(
        _compute_signed_measures(merge_result.before, -1, *keys)
    )


def _compute_signed_measures(
    lines: DataFrame, sign: int, *keys: Column | str
) -> DataFrame:
    """Aggregate lines by `keys` and multiply by `sign`. `priced_lines` distinguishes a zero sum from null."""
    return lines.groupBy(*keys).agg(
        (sign * count("*")).alias("lines"),
        (sign * count("sales")).alias("priced_lines"),
        (sign * total()).alias("total_sales"),
    )


def _total_sales_or_null() -> Column:
    return when(col("priced_lines") > 0, col("total_sales"))


def _order_month() -> Column:
    return month_start("order_date").alias("month")
