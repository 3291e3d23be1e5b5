"""Compare a rebuilt warehouse with the one it would replace.

Each build regenerates surrogate keys, so one new customer shifts the keys of most fact rows. Rows
are therefore matched on natural keys, and data changes are reported separately from surrogate key
changes. Only natural keys, surrogate keys and a hash of the remaining columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.columns import any_of, named, union_all
from tillhouse.functions.money import to_cents
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import LookupPlan, measure_table_sizes
from tillhouse.plans.build import AMOUNT_COLUMNS
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.loads import BLOCK_COLUMN
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.dimensions import CALENDAR_TABLE, KEYED_DIMENSIONS
from tillhouse.warehouse.fact import FACT_MONTH_COLUMN, FACT_TABLE
from tillhouse.warehouse.staging import STAGING_TABLE
from tillhouse.warehouse.verdict import CHECK_RESULTS_TABLE

# Natural key columns for each table, stable across builds.
IDENTITIES = {
    STAGING_TABLE: ("row_id",),
    **{dimension.table: dimension.identity for dimension in KEYED_DIMENSIONS},
    CALENDAR_TABLE: ("date_day",),
    FACT_TABLE: ("row_id",),
    "mart_monthly_sales": ("month",),
    "mart_region_category": ("region", "category"),
    "mart_top_products": ("product_id",),
    "mart_customer_summary": ("customer_id",),
    "mart_shipping_performance": ("ship_mode", "region"),
}
MONEY_COLUMNS = (*AMOUNT_COLUMNS, "cumulative_sales")
DIFFERENCES = ("added", "removed", "changed")
OUTCOMES = (*DIFFERENCES, "renumbered", "unchanged")

# The two 64-bit halves of a digest.
_HALVES = ("_low", "_high")


class OutputPathConflictError(ValueError):
    """Raised when the diff output would overwrite a warehouse's tables."""


def compare_warehouses(old: Warehouse, new: Warehouse, output: Warehouse) -> DataFrame:
    """Return per-table row counts for each of the `OUTCOMES`. Amounts are compared in whole cents.

    Writes the natural key and `outcome` of added, removed and changed rows to same-named tables in `output`.
    """
    if output.has(CHECK_RESULTS_TABLE) or output.root.rstrip("/") in (
        old.root.rstrip("/"),
        new.root.rstrip("/"),
    ):
        raise OutputPathConflictError(
            "The differences need a folder of their own, not that of a warehouse."
        )
    jobs = {
        table: partial(_compare_table, old, new, output, table) for table in IDENTITIES
    }
    with scratch_scope(old.spark):
        counts = run_concurrently(old.spark, jobs)
    schema = ", ".join(
        ["table_name string", *(f"{outcome} bigint" for outcome in OUTCOMES)]
    )
    return create_literal_df(
        old.spark, [(table, *row) for table, row in counts.items()], schema
    )


def _compare_table(
    old: Warehouse, new: Warehouse, output: Warehouse, table: str
) -> tuple[int, ...]:
    natural_key = IDENTITIES[table]
    sides = ((old, False), (new, True))
    combined_df = union_all(
        _summarise_rows(side, table).withColumn("_is_new", lit(is_new))
        for side, is_new in sides
    )
    surrogate_keys = [
        dimension.key
        for dimension in KEYED_DIMENSIONS
        if dimension.key in combined_df.columns
    ]
    # No task reads both versions of a row, so partial aggregation before the shuffle would not help.
    compared_df = (
        combined_df.repartition(*natural_key)
        .groupBy(*natural_key)
        .agg(
            every("_is_new").alias("_added"),
            every(~col("_is_new")).alias("_removed"),
            _any_column_differs(_HALVES).alias("_changed"),
            _any_column_differs(surrogate_keys).alias("_renumbered"),
        )
    )
    outcome = (
        when(col("_added"), "added")
        .when(col("_removed"), "removed")
        .when(col("_changed"), "changed")
        .when(col("_renumbered"), "renumbered")
        .otherwise("unchanged")
    )
    outcomes_df = materialize(
        compared_df.select(*natural_key, outcome.alias("outcome"))
    )
    output.replace(table, outcomes_df.filter(col("outcome").isin(*DIFFERENCES)))
    return tuple(
        outcomes_df.agg(
            *[count_if(col("outcome") == name) for name in OUTCOMES]
        ).first()
    )


def _any_column_differs(columns: Sequence[str]) -> Column:
    """Test whether any of these bigint columns varies within a group. Keys start at 1, so null can map to 0."""
    values = [zeroifnull(name) for name in columns]
    return any_of([lit(False), *(F.min(value) != F.max(value) for value in values)])


def _summarise_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Select natural keys, surrogate keys and a digest of the rest. Numeric digests aggregate without a sort."""
    table_df = warehouse.read(table).drop(BLOCK_COLUMN, FACT_MONTH_COLUMN)
    keys = [
        *IDENTITIES[table],
        *(
            dimension.key
            for dimension in KEYED_DIMENSIONS
            if dimension.key in table_df.columns
        ),
    ]
    # Adding zero normalises -0.0 to 0.0.
    df = table_df.withColumns(
        {
            name: to_cents(name) + 0.0
            for name in MONEY_COLUMNS
            if name in table_df.columns
        }
    )
    df = df.select(*keys, *named(_digest(sorted(set(table_df.columns) - set(keys)))))
    return _with_dimension_digests(warehouse, df) if table == FACT_TABLE else df


def _with_dimension_digests(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Hash the referenced dimensions' natural keys into each fact digest. Date keys are already natural keys."""
    dimension_dfs = {
        d.key: warehouse.read(d.table).select(
            d.key, *named(_digest(d.identity, "_member"))
        )
        for d in KEYED_DIMENSIONS
    }
    sizes = measure_table_sizes(dimension_dfs)
    planning_jobs = {
        key: partial(LookupPlan.for_size, fact_df, (key,), sizes[key])
        for key in dimension_dfs
    }
    combined_digest = {
        half: xxhash64(half, isnull(f"_member{half}"), f"_member{half}")
        for half in _HALVES
    }
    for key, plan in run_concurrently(warehouse.spark, planning_jobs).items():
        fact_df = (
            plan.join(fact_df, dimension_dfs[key], "left")
            .withColumns(combined_digest)
            .select(*fact_df.columns)
        )
    return fact_df


def _digest(columns: Sequence[str], prefix: str = "") -> dict[str, Column]:
    """Build a 128-bit digest of the columns. xxhash64 skips nulls, so each value is prefixed with a column tag."""
    tagged = [
        part
        for name in columns
        for part in (when(isnotnull(name), crc32(name.encode())), col(name))
    ]
    return {f"{prefix}{half}": xxhash64(lit(half), *tagged) for half in _HALVES}
