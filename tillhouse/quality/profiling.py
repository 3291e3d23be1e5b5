"""Profile the export: column statistics, duplicate row ids, unaccepted values and sales outliers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    isnotnull,
    length,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.functions.columns import names_where, explode_records, union_all
from tillhouse.functions.money import to_micros, total
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.ordering import exact_medians
from tillhouse.operators.repeats import find_duplicate_ids
from tillhouse.quality.checks import accepted_values, fails_any
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.staging import STAGING_TABLE


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and duplicate value counts per column, plus padding and length for strings.

    All statistics derive from row counts per value. Columns of the same type are aggregated
    together, so each is scanned once and no value is cast to string.
    """
    fields = df.schema.fields
    by_type = defaultdict(dict)
    for index, field in enumerate(fields):
        by_type[field.dataType][index] = field.name
    stats_df = union_all(
        _compute_column_stats(df, names, dtype == StringType())
        for dtype, names in by_type.items()
    )
    columns_df = create_literal_df(
        df.sparkSession,
        [
            (index, f.name, isinstance(f.dataType, StringType))
            for index, f in enumerate(fields)
        ],
        "column int, column_name string, is_text boolean",
    )
    count_columns = [
        "total_rows",
        "null_rows",
        "distinct_values",
        "repeated_values",
        "padded_rows",
    ]
    profile_df = columns_df.join(broadcast(stats_df), "column", "left").fillna(
        0, count_columns
    )
    string_stats = {
        name: when(col("is_text"), col(name)) for name in ("padded_rows", "max_length")
    }
    return profile_df.withColumns(string_stats).drop("column", "is_text")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated integer key with its row count, version count and differing columns.

    Duplicates are found by scanning only the key column. If they are few enough to broadcast,
    only their rows are shuffled. Either way, identical rows are aggregated before the shuffle.
    """
    duplicate_keys_df = materialize(find_duplicate_ids(df, key))
    candidates_df = (
        df.join(broadcast(duplicate_keys_df), key, "semi")
        if fits_broadcast(duplicate_keys_df)
        else df
    )
    versions_df = candidates_df.groupBy(*df.columns).agg(count("*").alias("_copies"))

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(
            lit(1), count("*") - 1
        )

    differing_columns = names_where(
        {name: has_conflict(name) for name in df.columns if name != key}
    )
    summary_df = versions_df.groupBy(key).agg(
        F.sum("_copies").alias("copies"),
        count("*").alias("versions"),
        array_join(differing_columns, ",").alias("differing_columns"),
    )
    return summary_df.filter("copies > 1")


def find_unaccepted_values(
    staged_df: DataFrame, accepted: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Find values outside each column's accepted list, with the affected line count and sales total."""
    checks = [
        accepted_values(STAGING_TABLE, name, values)
        for name, values in accepted.items()
    ]
    invalid_values = explode_records(
        {
            "column_name": lit(check.column),
            "value": when(check.violated(), col(check.column)),
        }
        for check in checks
    )
    return (
        staged_df.filter(fails_any(checks))
        .select("row_id", "sales", invalid_values)
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("lines"),
            total().alias("total_sales"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_sales_outliers(
    staged_df: DataFrame, median_multiplier: int = 20, min_lines: int = 5
) -> DataFrame:
    """Find stored lines above `median_multiplier` times the exact median of their product's positive sales."""
    lines_df = staged_df.select("row_id", "product_id", "sales").filter(
        "product_id is not null and sales > 0"
    )
    medians_df = exact_medians(lines_df, ["product_id"], "sales").filter(
        col("count") >= min_lines
    )
    medians_df = medians_df.selectExpr(
        "product_id", "median as median_sales", "count as product_lines"
    )
    return (
        lookup_join(lines_df, materialize(medians_df), "product_id")
        .filter(to_micros("sales") > to_micros(col("median_sales") * median_multiplier))
        .withColumn("ratio", col("sales") / col("median_sales"))
    )


def _compute_column_stats(
    df: DataFrame, columns: Mapping[int, str], is_string_type: bool
) -> DataFrame:
    column_values = explode_records(
        {"column": lit(index), "value": col(name)} for index, name in columns.items()
    )
    value, row_count = col("value"), col("count")
    aggregations = [
        F.sum(row_count).alias("total_rows"),
        F.sum(when(value.isNull(), row_count)).alias("null_rows"),
        count(value).alias("distinct_values"),
        count(when(row_count > 1, value)).alias("repeated_values"),
    ]
    if is_string_type:
        aggregations += [
            F.sum(when(value != trim(value), row_count)).alias("padded_rows"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        ]
    return (
        df.select(column_values)
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(*aggregations)
    )
