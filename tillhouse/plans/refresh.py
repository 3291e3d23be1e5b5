"""Incrementally refresh a warehouse from the change feed, with the same quality gate as a full build."""

from __future__ import annotations

import uuid
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.incremental.dimensions import refresh_attributes
from tillhouse.incremental.star import (
    extend_dimensions,
    merge_facts,
    stage_changes,
    unloaded_lines,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.plans.build import inspect_layer, measure
from tillhouse.plans.report import (
    FAILED,
    BuildReport,
    TableOutcome,
    record_end,
    record_start,
)
from tillhouse.quality.checks import fails_any, reasons
from tillhouse.quality.rules import QUARANTINE_CHECKS
from tillhouse.sources.loads import atomic_load
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.dimensions import KEYED_DIMENSIONS
from tillhouse.warehouse.layers import (
    DIMENSIONS,
    FACT,
    LAYERS,
    MART,
    STAGING,
    read_star,
)
from tillhouse.warehouse.staging import STAGING_TABLE
from tillhouse.warehouse.verdict import require_complete_star

QUARANTINE_TABLE = "quarantined_changes"


def refresh(
    warehouse: Warehouse, changes_df: DataFrame, *, quarantine: bool = False
) -> BuildReport:
    """Apply stored changes to staging, the dimensions and the fact table in order, then rebuild the marts.

    Each layer is validated after it is written. A failure leaves downstream layers untouched until
    the next successful refresh. With `quarantine`, a change that would fail a check is quarantined
    and its order line is left unchanged. The dashboard is unavailable during the refresh. If
    interrupted, rerun with the same changes.
    """
    require_complete_star(warehouse)
    build_id = uuid.uuid4().hex
    record_start(warehouse, build_id)
    outcomes = {
        table: TableOutcome(table) for layer in LAYERS for table in layer.tables
    }
    if quarantine:
        changes_df, outcomes[QUARANTINE_TABLE] = _quarantine_invalid_changes(
            warehouse, changes_df
        )

    get_unloaded_lines = cache(unloaded_lines)
    updates = {
        STAGING: lambda: stage_changes(warehouse, changes_df),
        DIMENSIONS: lambda: _update_dimensions(
            warehouse, get_unloaded_lines(warehouse)
        ),
        FACT: lambda: _update_fact(warehouse, get_unloaded_lines(warehouse)),
        MART: lambda: _rebuild_marts(warehouse),
    }
    tables = {}
    with scratch_scope(warehouse.spark):
        for layer, update in updates.items():
            update()
            tables |= {table: warehouse.read(table) for table in layer.tables}
            outcomes |= {
                outcome.table: outcome for outcome in inspect_layer(layer, tables)
            }
            if any(outcome.status == FAILED for outcome in outcomes.values()):
                break

    report = BuildReport(build_id, tuple(outcomes.values()))
    record_end(warehouse, report)
    return report


def _quarantine_invalid_changes(
    warehouse: Warehouse, changes_df: DataFrame
) -> tuple[DataFrame, TableOutcome]:
    """Quarantine changes that would fail a check. Return the valid changes and the quarantine table's metrics."""
    is_invalid = ~col("is_deleted") & fails_any(QUARANTINE_CHECKS)
    invalid_df = (
        changes_df.filter(is_invalid)
        .distinct()
        .withColumn("reasons", reasons(QUARANTINE_CHECKS))
    )
    warehouse.append_new(QUARANTINE_TABLE, invalid_df, "change_id")
    return (
        changes_df.filter(~is_invalid),
        measure({QUARANTINE_TABLE: warehouse.read(QUARANTINE_TABLE)})[0],
    )


def _update_dimensions(warehouse: Warehouse, unloaded_df: DataFrame) -> None:
    with atomic_load(warehouse) as load:
        extend_dimensions(load, read_star(warehouse), unloaded_df)
    with atomic_load(warehouse) as load:
        staged_df = warehouse.read(STAGING_TABLE)
        dims_with_attributes = [d for d in KEYED_DIMENSIONS if d.attributes]
        refreshed = {
            d.table: refresh_attributes(d, warehouse.read(d.table), staged_df)
            for d in dims_with_attributes
        }
        run_concurrently(
            warehouse.spark,
            {
                table: partial(load.replace, table, df)
                for table, df in refreshed.items()
            },
        )


def _update_fact(warehouse: Warehouse, unloaded_df: DataFrame) -> None:
    with atomic_load(warehouse) as load:
        merge_facts(load, read_star(warehouse), unloaded_df)


def _rebuild_marts(warehouse: Warehouse) -> None:
    MART.write(warehouse, read_star(warehouse))
