"""Incremental dimension updates. Assigned surrogate keys never change, because facts reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from tillhouse.functions.columns import all_of, all_not_null
from tillhouse.operators.joins import join_on
from tillhouse.sources.loads import atomic_load
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.dimensions import Dimension, build_calendar
from tillhouse.warehouse.staging import trim_names


def get_new_members(
    dimension: Dimension, existing: DataFrame, members: DataFrame
) -> DataFrame:
    """Return members missing from the dimension, with surrogate keys starting after its current maximum."""
    new_members = join_on(
        members, existing, dimension.identity, "anti", null_safe=dimension.identity
    )
    return dimension.assign_keys(
        new_members, after=existing.agg(F.max(dimension.key)).first()[0] or 0
    )


def get_missing_dates(calendar: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rows to add to the calendar so that it covers the dates in `lines` without gaps."""
    dates = lines.select("order_date", "ship_date").union(
        calendar.select("date_day", "date_day")
    )
    return build_calendar(dates).join(calendar, "date_key", "anti")


def refresh_attributes(
    dimension: Dimension, existing: DataFrame, lines: DataFrame
) -> DataFrame:
    """Recompute dimension attributes from `lines` only. Members with no matching line are unchanged."""
    current = dimension.members(lines).select(
        *dimension.identity, struct(*dimension.attributes).alias("current")
    )
    attributes = coalesce("current", struct(*dimension.attributes))
    joined = join_on(
        existing, current, dimension.identity, "left", null_safe=dimension.identity
    )
    return joined.withColumns(
        {name: attributes[name] for name in dimension.attributes}
    ).drop("current")


def upsert_members(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> DataFrame:
    """Upsert members from `changes` into a dimension that has attributes, and return the updated table.

    As in a full build, each attribute takes the maximum value ever seen. The `status` column
    records the result of this upsert for each row: inserted, updated or unchanged.
    """
    lines = trim_names(
        changes.filter(~col("is_deleted") & all_not_null(*dimension.identity))
    )
    with atomic_load(warehouse) as load:
        existing = warehouse.read(dimension.table).select(
            dimension.key, *dimension.columns
        )
        members = materialize(dimension.members(lines))

        incoming = members.withColumnsRenamed(
            {name: f"offered_{name}" for name in dimension.attributes}
        )
        merged_attributes = {
            name: greatest(name, f"offered_{name}") for name in dimension.attributes
        }
        is_unchanged = all_of(
            value.eqNullSafe(col(name)) for name, value in merged_attributes.items()
        )
        merged_members = existing.join(
            incoming, list(dimension.identity), "left"
        ).withColumns(
            merged_attributes
            | {"status": when(is_unchanged, "unchanged").otherwise("updated")}
        )
        new_members = get_new_members(dimension, existing, members).withColumn(
            "status", lit("inserted")
        )
        load.replace(
            dimension.table,
            merged_members.select(*new_members.columns).union(new_members),
        )
    return warehouse.read(dimension.table)
