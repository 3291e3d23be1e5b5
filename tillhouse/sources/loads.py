"""Crash-safe updates to Parquet tables, with no lost or duplicated rows.

A load computes all its output from the existing tables and stages it in a pending directory. It
then commits a manifest of the pending writes and applies them. A failure before the commit leaves
the tables unchanged; after the commit, the next load completes the pending writes first.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, call_function, col, expr, lit, pmod

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import fits_broadcast, join_on
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import (
    PartitionBy,
    Warehouse,
    rebalance_by_partition,
    rebalance_if_scattered,
    collect_partition_values,
)

BLOCK_COLUMN = "block"
PENDING_DIR = "pending"


def compute_block_id(position: str, width: int, blocks: int) -> Column:
    """Assign ranges of `width` values of the SQL expression `position` to `blocks` blocks, round-robin."""
    range_index = call_function("div", expr(position).cast("bigint"), lit(width))
    return pmod(range_index, lit(blocks)).cast("int")


def write_blocks(
    warehouse: Warehouse, table: str, df: DataFrame, **metadata: Any
) -> DataFrame:
    """Overwrite a table with the output of `KeyedTable.cut` and return it without the block column."""
    return warehouse.replace(
        table, df, BLOCK_COLUMN, layout=df.schema[BLOCK_COLUMN].metadata, **metadata
    ).drop(BLOCK_COLUMN)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned into blocks so that a load rewrites only the affected ones.

    `position` is an integer SQL expression that depends only on the keys. Each range of `width`
    positions shares a block, because changes cluster on recent ids, and ranges are assigned
    round-robin to `blocks` partitions. The width and block count are fixed at table creation.
    """

    name: str
    keys: tuple[str, ...]
    position: str
    width: int = 65_536
    blocks: int = 1_024

    def create(
        self, warehouse: Warehouse, df: DataFrame, expected_rows: int = 0
    ) -> None:
        """Create or overwrite the table, sizing blocks so that `expected_rows` need about one range per block."""
        write_blocks(warehouse, self.name, self.cut(df, expected_rows))

    def cut(
        self, df: DataFrame, expected_rows: int = 0, *, scanned: bool = False
    ) -> DataFrame:
        """Add the block column, with the layout as its metadata, and cluster the rows by it.

        Set `scanned` if `df` is a scan and thus cheap to read twice; it is then shuffled only if not already clustered.
        """
        layout = self._layout(expected_rows)
        with_block_df = self._in_blocks(df, layout).withMetadata(BLOCK_COLUMN, layout)
        return (
            rebalance_if_scattered(with_block_df, BLOCK_COLUMN)
            if scanned
            else rebalance_by_partition(with_block_df, BLOCK_COLUMN)
        )

    def read(self, warehouse: Warehouse, blocks: list[int] | None = None) -> DataFrame:
        """Read the given blocks, or the whole table by default."""
        df = warehouse.read(self.name)
        return (
            df if blocks is None else df.filter(col(BLOCK_COLUMN).isin(blocks))
        ).drop(BLOCK_COLUMN)

    def rows_of(self, warehouse: Warehouse, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized `keys`, scanning only their blocks."""
        return ChangedKeys(keys).among(
            self.read(warehouse, self.blocks_of(warehouse, keys))
        )

    def adopt(self, warehouse: Warehouse) -> None:
        """Migrate a table written without blocks to the block layout, preserving its rows."""
        df = warehouse.read(self.name)
        layout = self._layout(df.count())
        with atomic_load(warehouse) as load:
            load.replace(
                self.name,
                rebalance_by_partition(self._in_blocks(df, layout), BLOCK_COLUMN),
                BLOCK_COLUMN,
                layout=layout,
            )

    def has_blocks(self, warehouse: Warehouse) -> bool:
        return warehouse.note(self.name, "layout") is not None

    def blocks_of(self, warehouse: Warehouse, keys: DataFrame) -> list[int]:
        return collect_partition_values(self.with_block(warehouse, keys), BLOCK_COLUMN)

    def create_if_missing(self, warehouse: Warehouse, template_df: DataFrame) -> None:
        layout = self._layout()
        warehouse.create_if_missing(
            self.name, self._in_blocks(template_df, layout).schema, layout=layout
        )

    def with_block(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        return self._in_blocks(df, warehouse.note(self.name, "layout"))

    def _layout(self, expected_rows: int = 0) -> dict[str, int]:
        return {
            "width": max(self.width, expected_rows // self.blocks),
            "blocks": self.blocks,
        }

    def _in_blocks(self, df: DataFrame, layout: dict[str, int]) -> DataFrame:
        return df.withColumn(BLOCK_COLUMN, compute_block_id(self.position, **layout))


class ChangedKeys:
    """The materialized keys whose rows a load replaces. Key matching is null-safe."""

    def __init__(self, keys: DataFrame):
        can_broadcast = fits_broadcast(keys)
        self._keys = broadcast(keys) if can_broadcast else keys
        self._packed = None if can_broadcast else PackedIds.of(keys)
        self._are_few = can_broadcast or self._packed is not None

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a changed key (semi join)."""
        return self._join(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no changed key (anti join)."""
        return self._join(df, "anti")

    def replace(
        self, existing_df: DataFrame, new: DataFrame, partition_by: PartitionBy
    ) -> DataFrame:
        """Union the unchanged rows of `existing_df` with the `new` rows, clustered by partition.

        If the keys can be broadcast, directly or packed, unchanged rows are rewritten without a shuffle.
        """
        unchanged_df = self.others(existing_df)
        if self._are_few:
            return unchanged_df.unionByName(rebalance_by_partition(new, partition_by))
        return rebalance_by_partition(unchanged_df.unionByName(new), partition_by)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._packed:
            return (
                self._packed.mark(df, "_changed")
                .filter(col("_changed") == (how == "semi"))
                .drop("_changed")
            )
        return join_on(
            df, self._keys, self._keys.columns, how, null_safe=self._keys.columns
        )


class Load:
    """A set of writes, at most one per table, that are committed together. See `atomic_load`."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._steps: dict[str, dict] = {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        **metadata: Any,
    ) -> DataFrame:
        return self._prepare(
            table, df, action="replace", partition_by=partition_by, **metadata
        )

    def append(
        self, table: str, df: DataFrame, key: str, partition_by: str | None = None
    ) -> DataFrame:
        return self._prepare(
            table, df, action="append", key=key, partition_by=partition_by
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: PartitionBy,
        partitions: Collection,
    ) -> DataFrame:
        """Overwrite the given partitions with `df`, truncating those for which it has no rows.

        `df` should be clustered by partition, as it is when read from the table or after `rebalance_by_partition`.
        """
        pending_df = self._prepare(
            table, df, action="partitions", partition_by=partition_by
        )
        self._steps[table]["emptied"] = sorted(
            set(partitions) - set(collect_partition_values(pending_df, partition_by))
        )
        return pending_df

    def upsert(
        self,
        table: KeyedTable,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert the materialized `updates_df` (one row per key) and return the previous rows for those keys.

        `merge_fn` receives the union of existing and incoming rows, so at most two per key. It
        returns the row to keep for each key, or omits the key to delete it.
        """
        table.create_if_missing(self.warehouse, updates_df)
        return self._rewrite(
            table,
            updates_df,
            lambda existing_df: merge_fn(existing_df.unionByName(updates_df)),
        )

    def replace_keys(
        self, table: KeyedTable, keys: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Delete and return the rows for the materialized, distinct `keys`, then insert `df`, which must use only those keys."""
        table.create_if_missing(self.warehouse, df)
        return self._rewrite(table, keys, lambda existing_df: df)

    def written(self, table: str) -> DataFrame:
        """Read this load's pending output for the table. For a keyed table, that is the affected blocks' new content."""
        return self.warehouse.read(f"{PENDING_DIR}/{table}")

    def commit(self) -> None:
        self.warehouse.write_note(PENDING_DIR, "steps", self._steps)
        finish_pending_load(self.warehouse)

    def _rewrite(
        self,
        table: KeyedTable,
        keys: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform_fn` to the rows matching `keys`, rewrite their blocks, and return the previous rows."""
        keys = keys.select(*table.keys)
        jobs = {
            "blocks": partial(table.blocks_of, self.warehouse, keys),
            "changed": partial(ChangedKeys, keys),
        }
        blocks, changed_keys = run_concurrently(self.warehouse.spark, jobs).values()
        affected_blocks_df = self.warehouse.read(table.name).filter(
            col(BLOCK_COLUMN).isin(blocks)
        )

        existing_df = changed_keys.among(affected_blocks_df).drop(BLOCK_COLUMN)
        rewritten_df = changed_keys.replace(
            affected_blocks_df,
            table.with_block(self.warehouse, transform_fn(existing_df)),
            BLOCK_COLUMN,
        )
        self.replace_partitions(table.name, rewritten_df, BLOCK_COLUMN, blocks)
        return existing_df

    def _prepare(self, table: str, df: DataFrame, **step: Any) -> DataFrame:
        if table in self._steps:
            raise ValueError(f"This load already changes {table}.")
        self._steps[table] = step
        return self.warehouse.replace(f"{PENDING_DIR}/{table}", df)


@contextmanager
def atomic_load(warehouse: Warehouse) -> Iterator[Load]:
    """Yield a load that commits on successful exit. Until then, reads see the tables' pre-load state."""
    finish_pending_load(warehouse)
    with scratch_scope(warehouse.spark):
        load = Load(warehouse)
        yield load
    load.commit()


def finish_pending_load(warehouse: Warehouse) -> None:
    """Apply the pending writes of a committed load, if any. Every step is idempotent."""
    steps = warehouse.note(PENDING_DIR, "steps")
    if steps:
        write_jobs = {
            table: partial(_apply_pending_write, warehouse, table, **step)
            for table, step in steps.items()
        }
        run_concurrently(warehouse.spark, write_jobs)
        discard_pending_load(warehouse)


def discard_pending_load(warehouse: Warehouse) -> None:
    """Clear the manifest so that no earlier load is replayed, for example after its tables are rebuilt."""
    warehouse.write_note(PENDING_DIR, "steps", {})


def _apply_pending_write(
    warehouse: Warehouse, table: str, action: str, **arguments: object
) -> None:
    write_fn = {
        "replace": warehouse.replace,
        "append": warehouse.append_new,
        "partitions": warehouse.replace_partitions,
    }[action]
    write_fn(table, warehouse.read(f"{PENDING_DIR}/{table}"), **arguments)
