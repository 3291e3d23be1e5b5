"""Streaming jobs that log and monitor the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, trunc, window

from tillhouse.functions.columns import explode_records
from tillhouse.quality.checks import fails_any, reasons
from tillhouse.quality.rules import LINE_CHECKS
from tillhouse.sources.loads import KeyedTable, atomic_load
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.job import StreamJob, add_to_totals, filter_unseen_changes


def received_date() -> Column:
    return col("received_at").cast("date").alias("received_date")


def received_month() -> Column:
    return trunc(received_date(), "month").alias("received_month")


class ChangeLog(StreamJob):
    """Records each change exactly once, partitioned by received date.

    A redelivered change keeps its original `received_at`, so deduplication scans only that date's partition.
    """

    TABLE = "change_log"

    def apply(self, batch_df: DataFrame) -> None:
        lag_seconds = floor(
            (col("received_at") - col("changed_at")).cast("decimal(20, 6)")
        )
        changes_df = batch_df.distinct().select(
            "*", lag_seconds.cast("bigint").alias("lag_seconds"), received_date()
        )
        self.warehouse.append_new(
            self.TABLE, materialize(changes_df), "change_id", "received_date"
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(self.TABLE)


class WindowedFeedMetrics(StreamJob):
    """Aggregates change counts, sales and late arrivals per region over sliding event-time windows."""

    WINDOW, SLIDE, LATE_AFTER = "1 hour", "15 minutes", "10 minutes"
    TABLE = KeyedTable(
        "intake_windows",
        keys=("window_start", "region"),
        position="unix_date(date(window_start))",
        width=32,
    )

    def apply(self, batch_df: DataFrame) -> None:
        is_late = col("received_at") > col("changed_at") + expr(
            f"interval {self.LATE_AFTER}"
        )
        changes_df = batch_df.filter("not is_deleted").select(
            "change_id", "changed_at", "region", "sales", is_late.alias("late")
        )
        with atomic_load(self.warehouse) as load:
            windowed_df = filter_unseen_changes(
                load, materialize(changes_df.distinct())
            ).select(
                window("changed_at", self.WINDOW, self.SLIDE)["start"].alias(
                    "window_start"
                ),
                "region",
                lit(1).alias("changes"),
                col("late").cast("int").alias("late_changes"),
                col("sales").alias("total_sales"),
            )
            add_to_totals(
                load, self.TABLE, windowed_df, "changes", amounts=["total_sales"]
            )

    def result(self) -> DataFrame:
        return self.TABLE.read(self.warehouse)


class QualityMonitor(StreamJob):
    """Validates incoming lines against the staging checks, counts results per day, and quarantines failures."""

    QUARANTINE = "quarantined_changes"
    TABLE = KeyedTable(
        "daily_check_results",
        keys=("received_date", "column_name", "check_name"),
        position="year(received_date)",
        width=1,
    )

    def apply(self, batch_df: DataFrame) -> None:
        changes_df = materialize(batch_df.filter("not is_deleted").distinct())
        invalid_df = changes_df.filter(fails_any(LINE_CHECKS))
        invalid_df = invalid_df.select(
            "*", reasons(LINE_CHECKS).alias("reasons"), received_month()
        )
        self.warehouse.append_new(
            self.QUARANTINE, invalid_df, "change_id", "received_month"
        )

        check_results = explode_records(
            {
                "column_name": lit(check.column),
                "check_name": lit(check.name),
                "checked": lit(1),
                "failed": check.violated().cast("int"),
            }
            for check in LINE_CHECKS
        )
        with atomic_load(self.warehouse) as load:
            results_df = filter_unseen_changes(load, changes_df).select(
                received_date(), check_results
            )
            add_to_totals(load, self.TABLE, results_df, "checked")

    def result(self) -> DataFrame:
        return self.TABLE.read(self.warehouse)
