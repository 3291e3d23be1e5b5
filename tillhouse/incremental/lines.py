"""Order line tables maintained incrementally from the change feed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.ordering import first_per_key
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.loads import (
    BLOCK_COLUMN,
    ChangedKeys,
    KeyedTable,
    Load,
    discard_pending_load,
    finish_pending_load,
    write_blocks,
)
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.staging import Staging, trim_names

_VERSION_SCHEMA = "row_id bigint, changed_at timestamp_ntz, last_change_id bigint, is_deleted boolean, in_export boolean"


@dataclass(frozen=True)
class LineTable:
    """A table of current order lines, limited to the `columns` a job needs.

    Two optional columns are also available: `last_change_id` and `origin` (export, updated or inserted).
    After every load, any Parquet reader sees exactly the current lines. A narrow versions table
    tracks the latest change to each changed line, including deletes, so stale late-arriving changes
    and duplicates are detected and ignored.
    """

    name: str
    columns: tuple[str, ...] = LINE_COLUMNS

    def start_from(self, warehouse: Warehouse, export: DataFrame) -> None:
        """Rebuild the table from the raw export. Any change takes precedence over an exported line."""
        staged = self.in_blocks(Staging.of(export), export.count()).lines()
        lines = staged.withColumns(
            {"last_change_id": lit(None).cast("bigint"), "origin": lit("export")}
        )
        discard_pending_load(warehouse)
        self._forget_changes(warehouse)
        write_blocks(warehouse, self.name, lines.select(*self.columns, BLOCK_COLUMN))

    def in_blocks(self, staging: Staging, expected_rows: int) -> Staging:
        """Partition staged lines into this table's blocks. Lines already ordered by ID are not shuffled."""
        assign_blocks = partial(self._lines.cut, expected_rows=expected_rows)
        scanned = (
            None
            if staging.scanned is None
            else assign_blocks(staging.scanned, scanned=True)
        )
        shuffled = None if staging.shuffled is None else assign_blocks(staging.shuffled)
        return Staging(scanned, shuffled, staging.source)

    def adopt(self, warehouse: Warehouse) -> None:
        """Use the table as the incremental baseline if a full build last wrote it; otherwise leave it as is."""
        finish_pending_load(warehouse)
        if not self._lines.has_blocks(warehouse):
            self._forget_changes(warehouse)
            self._lines.adopt(warehouse)
        elif warehouse.note(self.name, "is_fresh"):
            self._forget_changes(warehouse)
            warehouse.write_note(self.name, "is_fresh", False)

    def merge(self, load: Load, changes: DataFrame) -> LineMergeResult:
        """Apply inserts, updates and deletes, reading and rewriting only the affected blocks."""
        new_changes = materialize(self._news(load.warehouse, changes))
        ids = new_changes.select("row_id")
        after = self._published(new_changes.filter("not is_deleted"))
        versions = new_changes.select(*_empty_versions_df(load.warehouse).columns)
        writes = {
            "lines": partial(load.replace_keys, self._lines, ids, after),
            "versions": partial(load.replace_keys, self._versions, ids, versions),
        }
        before = run_concurrently(load.warehouse.spark, writes)["lines"]
        return LineMergeResult(ids, before, after, self.read(load.warehouse))

    def read(self, warehouse: Warehouse, ids: DataFrame | None = None) -> DataFrame:
        """Read all lines, or only those matching the materialized row IDs in `ids`."""
        return (
            self._lines.read(warehouse)
            if ids is None
            else self._lines.rows_of(warehouse, ids)
        )

    @property
    def _lines(self) -> KeyedTable:
        return KeyedTable(self.name, keys=("row_id",), position="row_id")

    @property
    def _versions(self) -> KeyedTable:
        return KeyedTable(f"{self.name}_versions", keys=("row_id",), position="row_id")

    def _news(self, warehouse: Warehouse, changes: DataFrame) -> DataFrame:
        """Return the latest change per line, unless it or a newer change has already been applied."""
        source_columns = [name for name in self.columns if name in LINE_COLUMNS]
        latest = _get_latest_changes(
            changes.select(*source_columns, "is_deleted", "changed_at", "change_id")
        )
        latest = materialize(latest.withColumnRenamed("change_id", "last_change_id"))
        self._lines.create_if_missing(
            warehouse, self._published(latest.withColumn("in_export", lit(False)))
        )
        self._versions.create_if_missing(warehouse, _empty_versions_df(warehouse))

        reads = {
            t.name: partial(t.rows_of, warehouse, latest.select("row_id"))
            for t in (self._lines, self._versions)
        }
        existing, versions = run_concurrently(warehouse.spark, reads).values()
        sequence_key = struct("changed_at", "last_change_id")
        return (
            latest.join(
                versions.select("row_id", sequence_key.alias("seen"), "in_export"),
                "row_id",
                "left",
            )
            .filter(isnull("seen") | (sequence_key > col("seen")))
            .join(
                existing.select("row_id", lit(True).alias("is_stored")),
                "row_id",
                "left",
            )
            .withColumn("in_export", coalesce("in_export", "is_stored", lit(False)))
            .drop("seen", "is_stored")
        )

    def _published(self, changes: DataFrame) -> DataFrame:
        origin = when(col("in_export"), "updated").otherwise("inserted")
        return changes.withColumn("origin", origin).select(*self.columns)

    def _forget_changes(self, warehouse: Warehouse) -> None:
        if warehouse.has(self._versions.name):
            self._versions.create(warehouse, _empty_versions_df(warehouse))


@dataclass(frozen=True)
class LineMergeResult:
    """The result of a merge. It must be read before its load is committed.

    `ids` holds the changed row IDs; `before` and `after` hold their old and new rows, where present.
    """

    ids: DataFrame
    before: DataFrame
    after: DataFrame
    stored: DataFrame

    @property
    def table(self) -> DataFrame:
        """The full table with the merge applied."""
        return ChangedKeys(self.ids).others(self.stored).unionByName(self.after)


def apply_changes(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the staged lines with all changes applied, for jobs that do not maintain a line table."""
    latest = materialize(_get_latest_changes(changes))
    unchanged = ChangedKeys(latest.select("row_id")).others(staged)
    return unchanged.union(latest.filter("not is_deleted").select(*staged.columns))


def batch_by_arrival(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of changes into batches of roughly equal size, ordered by arrival time."""
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    cutoffs = (
        changes.agg(
            percentile_approx("received_at", quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    batches = []
    for cutoff in cutoffs[:-1]:
        in_batch = col("received_at") <= lit(cutoff).cast("timestamp_ntz")
        batches.append(changes.filter(in_batch))
        changes = changes.filter(~in_batch)
    return [*batches, changes]


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return trim_names(
        first_per_key(changes, ["row_id"], [desc("changed_at"), desc("change_id")])
    )


def _empty_versions_df(warehouse: Warehouse) -> DataFrame:
    return create_literal_df(warehouse.spark, [], _VERSION_SCHEMA)
