"""Find order lines that are inconsistent with each other or with the dimensions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.columns import all_not_null, any_of, explode_records, union_all
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import CUSTOMER, PRODUCT, Dimension, get_date_range
from tillhouse.warehouse.staging import Staging


def find_conflicting_attributes(staged_df: DataFrame) -> DataFrame:
    """Find customers and products whose order lines have conflicting attribute values.

    Reports the value used by the dimension (the maximum), the value on the latest line, and the
    number of lines whose value is overridden.
    """
    variants_df = (
        union_all(
            _count_attribute_values(staged_df, dimension)
            for dimension in (CUSTOMER, PRODUCT)
        )
        .filter(all_not_null("entity_id", "value"))
        .groupBy("entity_id", "attribute", "value")
        .agg(F.sum("lines").alias("lines"), F.max("last_seen").alias("last_seen"))
    )
    conflicts_df = variants_df.groupBy("entity_id", "attribute").agg(
        count("*").alias("variants"),
        F.max("value").alias("chosen_value"),
        max_by("value", "last_seen").alias("latest_value"),
        (F.sum("lines") - max_by("lines", "value")).alias("overridden_lines"),
    )
    return conflicts_df.filter("variants > 1").select(
        "attribute", *conflicts_df.drop("attribute").columns
    )


def find_inconsistent_orders(staging: Staging) -> DataFrame:
    """Find orders with multiple customers, order dates or ship modes, which get counted in multiple groups.

    Distinct counts are expensive, so a first pass finds the few orders whose minimum and maximum
    values differ, and only those are counted.
    """
    header_columns = ("customer_id", "order_date", "ship_mode")
    lines_df = staging.for_rereading("row_id", "order_id", *header_columns, "sales")
    has_conflict = any_of(F.min(name) != F.max(name) for name in header_columns)
    inconsistent_df = (
        lines_df.groupBy("order_id")
        .agg(has_conflict.alias("differs"))
        .filter("differs")
        .select("order_id")
    )
    return (
        lookup_join(lines_df, materialize(inconsistent_df), "order_id", "semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            countDistinct("customer_id").alias("customers"),
            countDistinct("order_date").alias("order_dates"),
            countDistinct("ship_mode").alias("ship_modes"),
            countDistinct(month_start("order_date")).alias("months"),
            total().alias("total_sales"),
        )
    )


def find_duplicate_entries(staged_df: DataFrame) -> DataFrame:
    """Find lines with the same order, product and amount but different row ids, and report the excess sales.

    Staging keeps these lines because they may be legitimate. Many of them suggest a resubmitted order.
    """
    keys = ("order_id", "product_id", "sales")
    row_id_bounds = [
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    ]
    counts_df = (
        staged_df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("lines"), *row_id_bounds)
    )
    return counts_df.filter("lines > 1").withColumn(
        "excess_sales", (col("lines") - 1) * col("sales")
    )


def find_unknown_members(staged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Find customers, products, ship modes and dates referenced by changes but missing from the dimensions."""
    id_columns = ["customer_id", "product_id", "ship_mode"]
    date_columns = ["order_date", "ship_date"]
    date_range = (
        get_date_range(staged_df).select(struct("first_day", "last_day")).scalar()
    )
    changes_df = (
        changes_df.filter("not is_deleted")
        .select("change_id", *id_columns, *date_columns)
        .distinct()
    )
    changes_df = changes_df.withColumn("calendar", date_range)
    for name in date_columns:
        in_range = col(name).between(
            col("calendar.first_day"), col("calendar.last_day")
        )
        changes_df = changes_df.withColumn(
            name, when(in_range, None).otherwise(col(name).cast("string"))
        )

    # Union in the known values with a null change id, so the aggregation also does the matching.
    values_df = union_all(
        [
            changes_df.unpivot(
                "change_id", [*id_columns, *date_columns], "column_name", "value"
            ),
            staged_df.unpivot([], id_columns, "column_name", "value"),
        ]
    )
    return (
        values_df.filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("changes"),
            F.min("change_id").alias("first_change_id"),
            F.max(isnull("change_id")).alias("known"),
        )
        .filter("not known")
        .drop("known")
    )


def _count_attribute_values(staged_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each dimension member's attribute values with their `lines` count and `last_seen` sort key."""
    # Pack date and row id into one number, null dates first. Unlike a struct, its max needs no sort.
    epoch_day = coalesce(unix_date("order_date"), lit(-(2**31))).cast("decimal(10, 0)")
    sort_key = epoch_day * lit(Decimal(2**64)) + col("row_id")
    versions_df = staged_df.groupBy(*dimension.columns).agg(
        count("*").alias("lines"), F.max(sort_key).alias("last_seen")
    )
    attribute_values = explode_records(
        {
            "attribute": lit(name),
            "entity_id": col(dimension.identity[0]),
            "value": col(name),
        }
        for name in dimension.attributes
    )
    return versions_df.select(attribute_values, "lines", "last_seen")
