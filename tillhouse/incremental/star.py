"""Incremental loads into an existing warehouse: first the staging table, then the star schema.

Between the two steps, a small table tracks the lines still to be loaded into the star schema, with
their old and new fact partitions. An interruption or a failed check therefore loses no changes, and
the fact table never has to be scanned to locate a line.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_key
from tillhouse.incremental.dimensions import get_missing_dates, get_new_members
from tillhouse.incremental.lines import LineTable
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.quality.checks import run_checks
from tillhouse.quality.rules import REFERENTIAL_CHECKS
from tillhouse.sources.loads import ChangedKeys, Load, atomic_load
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import (
    Warehouse,
    build_partition_filter,
    collect_partition_values,
)
from tillhouse.sources.tables import read_order_lines
from tillhouse.warehouse.dimensions import CALENDAR_TABLE, KEYED_DIMENSIONS, Dimension
from tillhouse.warehouse.fact import (
    FACT_PARTITION_COLUMNS,
    FACT_TABLE,
    build_fact,
    with_partition_columns,
)
from tillhouse.warehouse.layers import Tables, read_star
from tillhouse.warehouse.staging import STAGING_TABLE, Staging, stage_export

STAGED_LINES = LineTable(STAGING_TABLE)
UNLOADED_TABLE = "unloaded_lines"


class ReferentialIntegrityError(RuntimeError):
    """Raised when a load would leave facts referencing missing dimension keys. The star schema is unchanged."""


def stage_for_incremental_loads(spark: SparkSession, data_dir: str) -> Staging:
    """Stage a data directory's export for a full build, partitioned into the blocks incremental loads use."""
    return STAGED_LINES.in_blocks(
        stage_export(spark, data_dir), read_order_lines(spark, data_dir).count()
    )


def load_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Stage the changes, append new dimension members and dates, and rewrite the affected fact partitions."""
    stage_changes(warehouse, changes)
    with atomic_load(warehouse) as load:
        star, lines = read_star(warehouse), unloaded_lines(warehouse)
        star |= extend_dimensions(load, star, lines)
        star[FACT_TABLE] = merge_facts(load, star, lines)

        # Dimensions are append-only, so only the rewritten fact partitions need checking.
        failed_columns = [
            row.column_name
            for row in run_checks(star, REFERENTIAL_CHECKS).collect()
            if not row.passed
        ]
        if failed_columns:
            raise ReferentialIntegrityError(
                f"Facts refer to missing members in {', '.join(failed_columns)}."
            )


def stage_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge the changes into the staging table and record the lines still to be loaded into the star schema."""
    STAGED_LINES.adopt(warehouse)
    with atomic_load(warehouse) as load:
        merge_result = STAGED_LINES.merge(load, changes)
        changed_lines = merge_result.before.unionByName(merge_result.after).withColumn(
            "order_date_key", date_key("order_date")
        )
        pending = with_partition_columns(changed_lines).select(
            "row_id", *FACT_PARTITION_COLUMNS
        )
        if warehouse.has(UNLOADED_TABLE):
            pending = pending.union(warehouse.read(UNLOADED_TABLE))
        load.replace(UNLOADED_TABLE, pending.distinct())


def unloaded_lines(warehouse: Warehouse) -> DataFrame:
    """Materialize and return the staged lines not yet loaded into the star schema."""
    return materialize(
        STAGED_LINES.read(warehouse, warehouse.read(UNLOADED_TABLE).select("row_id"))
    )


def extend_dimensions(
    load: Load, star: Tables, lines: DataFrame
) -> dict[str, DataFrame]:
    """Append new members and dates from `lines`, and return the updated dimensions."""

    def append_rows(table: str, key: str, df: DataFrame) -> DataFrame:
        return star[table].unionByName(
            load.append(table, df, key), allowMissingColumns=True
        )

    def append_new_members(dimension: Dimension) -> DataFrame:
        new_members = get_new_members(
            dimension, star[dimension.table], dimension.members(lines)
        )
        return append_rows(dimension.table, dimension.key, new_members)

    jobs = {
        dimension.table: partial(append_new_members, dimension)
        for dimension in KEYED_DIMENSIONS
    }
    jobs[CALENDAR_TABLE] = partial(
        append_rows,
        CALENDAR_TABLE,
        "date_key",
        get_missing_dates(star[CALENDAR_TABLE], lines),
    )
    return run_concurrently(load.warehouse.spark, jobs)


def merge_facts(load: Load, star: Tables, lines: DataFrame) -> DataFrame:
    """Rewrite the old and new fact partitions of the pending lines, and return those partitions' rows."""
    pending = load.warehouse.read(UNLOADED_TABLE)
    new_facts = materialize(with_partition_columns(build_fact(lines, star)))
    partitions = collect_partition_values(
        pending.union(new_facts.select(*pending.columns)).dropna(),
        FACT_PARTITION_COLUMNS,
    )
    existing_facts = star[FACT_TABLE].filter(
        build_partition_filter(FACT_PARTITION_COLUMNS, partitions)
    )
    merged_facts = ChangedKeys(pending.select("row_id")).replace(
        existing_facts, new_facts, FACT_PARTITION_COLUMNS
    )
    load.replace(UNLOADED_TABLE, pending.limit(0))
    return load.replace_partitions(
        FACT_TABLE, merged_facts, FACT_PARTITION_COLUMNS, partitions
    )
