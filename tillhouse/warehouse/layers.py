"""Write the warehouse layer by layer. Each layer reads the tables written by upstream layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.loads import BLOCK_COLUMN, discard_pending_load, write_blocks
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.dimensions import (
    CALENDAR_TABLE,
    KEYED_DIMENSIONS,
    build_calendar,
)
from tillhouse.warehouse.fact import FACT_TABLE, build_fact, write_fact
from tillhouse.warehouse.marts import MARTS
from tillhouse.warehouse.sales import StagedSales, StarSales
from tillhouse.warehouse.staging import STAGING_TABLE, Staging

Tables = Mapping[str, DataFrame]

_DIMENSION_BUILDERS = {d.table: d.build for d in KEYED_DIMENSIONS} | {
    CALENDAR_TABLE: build_calendar
}


@dataclass(frozen=True)
class Layer:
    """A group of tables that depend on upstream layers but not on each other.

    `prepare` runs once on the upstream tables, and its result is passed to every `write_table` call.
    """

    name: str
    tables: tuple[str, ...]
    write_table: Callable[[Warehouse, Any, str], DataFrame]
    prepare: Callable[[Tables], Any] = dict

    def write(self, warehouse: Warehouse, inputs: Tables) -> dict[str, DataFrame]:
        """Write the layer's tables concurrently and return the stored tables by name."""
        prepared_inputs = self.prepare(inputs)
        jobs = {
            table: partial(self.write_table, warehouse, prepared_inputs, table)
            for table in self.tables
        }
        with scratch_scope(warehouse.spark):
            return run_concurrently(warehouse.spark, jobs)


def _write_staging(warehouse: Warehouse, inputs: Tables, table: str) -> DataFrame:
    """Write the staging table, preserving any block partitioning so the first load avoids a full rewrite."""
    discard_pending_load(warehouse)
    if BLOCK_COLUMN in inputs[STAGING_TABLE].columns:
        return write_blocks(warehouse, table, inputs[STAGING_TABLE], is_fresh=True)
    return warehouse.replace(table, inputs[STAGING_TABLE])


def _write_dimension(warehouse: Warehouse, inputs: Tables, table: str) -> DataFrame:
    return warehouse.replace(table, _DIMENSION_BUILDERS[table](inputs[STAGING_TABLE]))


def _write_fact(warehouse: Warehouse, inputs: Tables, table: str) -> DataFrame:
    return write_fact(warehouse, build_fact(inputs[STAGING_TABLE], inputs))


def _write_mart(warehouse: Warehouse, sales: StarSales, table: str) -> DataFrame:
    return warehouse.replace(table, MARTS[table](sales))


STAGING = Layer("staging", (STAGING_TABLE,), _write_staging)
DIMENSIONS = Layer("dimensions", tuple(_DIMENSION_BUILDERS), _write_dimension)
FACT = Layer("fact", (FACT_TABLE,), _write_fact)
MART = Layer("marts", tuple(MARTS), _write_mart, prepare=StarSales)
LAYERS = (STAGING, DIMENSIONS, FACT, MART)

STAR_TABLES = (*DIMENSIONS.tables, FACT_TABLE)


def write_through(
    last: Layer, warehouse: Warehouse, staged: DataFrame
) -> dict[str, DataFrame]:
    """Write all layers up to and including `last`, without quality checks, and return their tables."""
    tables = {STAGING_TABLE: staged}
    for layer in LAYERS[: LAYERS.index(last) + 1]:
        tables |= layer.write(warehouse, tables)
    return tables


def write_marts_only(warehouse: Warehouse, staging: Staging) -> dict[str, DataFrame]:
    """Write the marts directly from staged lines, for jobs that do not need the star schema."""
    with scratch_scope(warehouse.spark):
        sales = StagedSales(Staging(staging.for_rereading()))

        def write_mart(table: str) -> DataFrame:
            return warehouse.replace(table, MARTS[table](sales))

        return run_concurrently(
            warehouse.spark, {table: partial(write_mart, table) for table in MARTS}
        )


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table: warehouse.read(table) for table in STAR_TABLES}
