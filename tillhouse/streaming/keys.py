"""Surrogate key lookup for incoming order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.columns import all_not_null, union_all
from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.loads import atomic_load
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Warehouse
from tillhouse.streaming.feed import received_month
from tillhouse.streaming.job import StreamJob, filter_unseen_changes
from tillhouse.warehouse.dimensions import CUSTOMER, PRODUCT, SHIP_MODE


class KeyLookup(StreamJob):
    """Routes lines whose dimension keys all resolve to the matched table, and the rest to the parked table.

    Dimensions are reread from `star` for every micro-batch to pick up new members.
    Each change is classified once: a redelivery does not move it between the two tables.
    """

    DIMENSIONS = (CUSTOMER, PRODUCT, SHIP_MODE)
    TABLES = {"matched": "matched_lines", "parked": "parked_lines"}

    def __init__(self, warehouse: Warehouse, star: Warehouse):
        super().__init__(warehouse)
        self.star = star

    def apply(self, batch_df: DataFrame) -> None:
        natural_keys = [d.identity[0] for d in self.DIMENSIONS]
        surrogate_keys = [d.key for d in self.DIMENSIONS]
        changes_df = batch_df.filter("not is_deleted").select(
            "change_id",
            "row_id",
            *natural_keys,
            date_key("order_date").alias("order_date_key"),
            "sales",
            received_month(),
        )
        with atomic_load(self.warehouse) as load:
            changes_df = materialize(changes_df.distinct())
            lines_df = filter_unseen_changes(load, changes_df)
            for dimension in self.DIMENSIONS:
                dimension_df = self.star.read(dimension.table).select(
                    dimension.key, *dimension.identity
                )
                lines_df = lookup_join(
                    lines_df,
                    dimension_df,
                    dimension.identity,
                    "left",
                    traffic=changes_df,
                )

            status = (
                when(all_not_null(*surrogate_keys, "order_date_key"), "matched")
                .otherwise("parked")
                .alias("status")
            )
            lines_df = materialize(
                lines_df.select(
                    "change_id",
                    "row_id",
                    *surrogate_keys,
                    "order_date_key",
                    "sales",
                    status,
                    "received_month",
                )
            )
            for status_name, table in self.TABLES.items():
                load.append(
                    table,
                    lines_df.filter(col("status") == status_name),
                    "change_id",
                    "received_month",
                )

    def result(self) -> DataFrame:
        return union_all(
            self.warehouse.read(table) for table in self.TABLES.values()
        ).drop("received_month")
