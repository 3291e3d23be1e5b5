"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import total
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.loads import KeyedTable, Load, finish_pending_load
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.storage import MissingTableError, Warehouse


class StreamJob(ABC):
    """A streaming job that maintains tables in its own warehouse directory.

    Spark's checkpoint guarantees that each micro-batch is processed at least once, and `apply` must
    be idempotent. The job can therefore be stopped and restarted at any point.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as "1 minute". By default, process available input and stop."""
        writer = stream_df.writeStream.foreachBatch(self._apply_in_scope)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.warehouse.path("stream_checkpoint")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        finish_pending_load(self.warehouse)
        self.start(stream_df).awaitTermination()
        try:
            return self.result()
        except MissingTableError:
            # No input has arrived yet, so process an empty batch to create the tables.
            self._apply_in_scope(
                create_literal_df(self.warehouse.spark, [], stream_df.schema)
            )
            return self.result()

    def _apply_in_scope(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        with scratch_scope(self.warehouse.spark):
            self.apply(batch_df)


SEEN_CHANGES = KeyedTable("seen_changes", keys=("change_id",), position="change_id")


def filter_unseen_changes(load: Load, changes_df: DataFrame) -> DataFrame:
    """Return changes no earlier load has processed, and record their ids. `changes_df` must be materialized and distinct."""
    seen_df = load.upsert(
        SEEN_CHANGES, changes_df.select("change_id"), lambda ids_df: ids_df.distinct()
    )
    return changes_df.join(seen_df, "change_id", "anti")


def add_to_totals(
    load: Load,
    table: KeyedTable,
    deltas_df: DataFrame,
    count_column: str,
    amounts: Sequence[str] = (),
) -> None:
    """Sum the non-key columns of `deltas_df` by key and add them to the table's running totals.

    Groups whose `count_column` drops to zero are deleted. `amounts` lists the monetary columns.
    """

    def sum_by_key(df: DataFrame, having: str = "true") -> DataFrame:
        measures = [name for name in df.columns if name not in table.keys]
        sum_exprs = [
            (total(name) if name in amounts else F.sum(name)).alias(name)
            for name in measures
        ]
        return df.groupBy(*table.keys).agg(*sum_exprs).filter(having)

    load.upsert(
        table,
        materialize(sum_by_key(deltas_df)),
        partial(sum_by_key, having=f"{count_column} != 0"),
    )
