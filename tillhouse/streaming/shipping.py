"""Shipping status tracking for order lines created without a ship date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, least, lit, struct, when

from tillhouse.sources.loads import BLOCK_COLUMN, KeyedTable, Load, atomic_load
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import collect_partition_values
from tillhouse.streaming.job import StreamJob

SHIPPING_DEADLINE = "interval 168 hours"


class ShipConfirmations(StreamJob):
    """Tracks whether each initially unshipped line was shipped or cancelled on time, is waiting, or is overdue.

    A line's status depends on only two events: the earliest without a ship date, and the earliest
    that ships or deletes it. Both are minimums, so the result is independent of arrival order.
    Deadlines are evaluated in event time, against the latest `changed_at` seen so far.
    """

    TABLE = KeyedTable("ship_confirmations", keys=("row_id",), position="row_id")
    CLOCK = "feed_clock"
    # The earliest `opened_at` among the waiting lines in each block of the table.
    WAITING = "waiting_blocks"

    def apply(self, batch_df: DataFrame) -> None:
        change = struct("changed_at", "change_id", "is_deleted")
        is_closing = col("is_deleted") | isnotnull("ship_date")
        events = batch_df.select(
            "row_id", when(~is_closing, change), when(is_closing, change)
        )
        events = events.toDF("row_id", "opening", "closing")

        with atomic_load(self.warehouse) as load:
            overdue_before = self._advance_clock(load, batch_df) - expr(
                SHIPPING_DEADLINE
            )
            if self.warehouse.has(self.WAITING):
                events = events.union(
                    self._expired(overdue_before).select(*events.columns)
                )
            compute_statuses = partial(
                _compute_shipping_statuses, overdue_before=overdue_before
            )
            load.upsert(
                self.TABLE, materialize(compute_statuses(events)), compute_statuses
            )
            self._note_waiting(load)

    def result(self) -> DataFrame:
        tracked_df = self.TABLE.read(self.warehouse).filter(isnotnull("status"))
        return tracked_df.select("row_id", "opened_at", "closed_at", "status")

    def _expired(self, overdue_before: Column) -> DataFrame:
        """Return waiting lines that are now overdue, even without a new change. Only their blocks are scanned."""
        is_overdue = col("opened_at") < overdue_before
        blocks = collect_partition_values(
            self.warehouse.read(self.WAITING).filter(is_overdue), BLOCK_COLUMN
        )
        return self.TABLE.read(self.warehouse, blocks).filter(
            (col("status") == "waiting") & is_overdue
        )

    def _note_waiting(self, load: Load) -> None:
        min_opened_at = F.min(when(col("status") == "waiting", col("opened_at"))).alias(
            "opened_at"
        )
        block_stats_df = (
            load.written(self.TABLE.name).groupBy(BLOCK_COLUMN).agg(min_opened_at)
        )
        if self.warehouse.has(self.WAITING):
            block_stats_df = block_stats_df.union(
                self.warehouse.read(self.WAITING).join(
                    block_stats_df, BLOCK_COLUMN, "anti"
                )
            )
        load.replace(self.WAITING, block_stats_df)

    def _advance_clock(self, load: Load, batch_df: DataFrame) -> Column:
        event_times_df = batch_df.select("changed_at")
        if self.warehouse.has(self.CLOCK):
            event_times_df = event_times_df.union(self.warehouse.read(self.CLOCK))
        max_event_time_df = load.replace(
            self.CLOCK, event_times_df.agg(F.max("changed_at").alias("changed_at"))
        )
        return lit(
            max_event_time_df.select(col("changed_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")


def _compute_shipping_statuses(events: DataFrame, overdue_before: Column) -> DataFrame:
    """Return one row per line with its shipping status, which is null if the line's first change closed it."""
    first_events_df = events.groupBy("row_id").agg(
        F.min("opening").alias("opening"), F.min("closing").alias("closing")
    )
    opened_at = col("opening.changed_at")
    closed_at = col("closing.changed_at")
    closed_on_time = closed_at <= opened_at + expr(SHIPPING_DEADLINE)
    status = (
        when(closed_on_time & col("closing.is_deleted"), "cancelled")
        .when(closed_on_time, "shipped")
        .when(opened_at < overdue_before, "overdue")
        .otherwise("waiting")
    )
    return first_events_df.withColumns(
        {
            "opened_at": opened_at,
            "closed_at": when(closed_on_time, closed_at),
            "status": when(col("opening") == least("opening", "closing"), status),
        }
    )
