"""Declarative data quality checks, evaluated together in one Spark query.

Every check reduces to counting rows per value, so checks across all tables share a few shuffles,
and partial aggregation reduces a hot key to one row per task. Referential integrity checks need
no join either: parent keys are aggregated together with child keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.types import IntegralType

from tillhouse.functions.columns import any_of, names_where, explode_records, union_all
from tillhouse.operators.repeats import find_duplicate_ids

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column. Nulls fail only `not_null`."""

    table: str
    column: str
    name: str
    accepted: tuple[str, ...] = ()
    parent_table: str | None = None
    parent_column: str | None = None

    @property
    def is_row_level(self) -> bool:
        """Whether the check can be evaluated on each row independently."""
        return self.name in (NOT_NULL, ACCEPTED_VALUES)

    def violated(self) -> Column:
        """Return a predicate that is true for rows failing this row-level check and false otherwise."""
        if not self.is_row_level:
            raise ValueError(f"A single row cannot fail a {self.name} check.")
        value = col(self.column)
        return (
            value.isNull()
            if self.name == NOT_NULL
            else value.isNotNull() & ~value.isin(*self.accepted)
        )


def unique(table: str, column: str) -> Check:
    """Create a check that counts one failure per duplicated value."""
    return Check(table, column, UNIQUE)


def not_null(table: str, column: str) -> Check:
    """Create a check that counts one failure per row where the column is null."""
    return Check(table, column, NOT_NULL)


def accepted_values(table: str, column: str, values: Iterable[str]) -> Check:
    """Create a check that counts one failure per distinct value not in `values`."""
    return Check(table, column, ACCEPTED_VALUES, accepted=tuple(values))


def relationships(
    table: str, column: str, parent_table: str, parent_column: str
) -> Check:
    """Create a foreign key check that counts one failure per orphan row. Both columns must have the same type."""
    return Check(
        table,
        column,
        RELATIONSHIPS,
        parent_table=parent_table,
        parent_column=parent_column,
    )


def reasons(checks: Iterable[Check]) -> Column:
    """The row-level checks that a row fails, as an array such as `[sales:not_null]`."""
    return names_where(
        {f"{check.column}:{check.name}": check.violated() for check in checks}
    )


def fails_any(checks: Iterable[Check]) -> Column:
    return any_of(check.violated() for check in checks)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one `RESULT_SCHEMA` row per check, whether it passes or fails."""
    integer_unique_checks = {}
    other_integer_checks = {}
    string_checks = {}
    for index, check in enumerate(checks):
        if not isinstance(
            tables[check.table].schema[check.column].dataType, IntegralType
        ):
            string_checks[index] = check
        elif check.name == UNIQUE:
            integer_unique_checks[index] = check
        else:
            other_integer_checks[index] = check

    # Seed each check with zero failures so that passing checks also get a result row.
    spark = tables[checks[0].table].sparkSession
    failure_counts = [
        spark.range(len(checks), numPartitions=1).selectExpr(
            "int(id) as check", "0L as failures"
        )
    ]
    if integer_unique_checks:
        duplicates_df = find_duplicate_ids(
            _select_check_values(tables, integer_unique_checks, "bigint"),
            "value",
            groups=["check"],
        )
        failure_counts.append(duplicates_df.select("check", lit(1).alias("failures")))
    for check_group, value_type in (
        (other_integer_checks, "bigint"),
        (string_checks, "string"),
    ):
        if check_group:
            failure_counts.append(
                _failures_per_value(
                    _select_check_values(tables, check_group, value_type), checks
                )
            )

    return (
        union_all(failure_counts)
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
        .select(
            _value_for_check(check.table for check in checks).alias("table_name"),
            _value_for_check(check.column for check in checks).alias("column_name"),
            _value_for_check(check.name for check in checks).alias("check_name"),
            "failures",
            (col("failures") == 0).alias("passed"),
        )
    )


def _select_check_values(
    tables: Mapping[str, DataFrame], checks: Mapping[int, Check], value_type: str
) -> DataFrame:
    """Select the values to count for each indexed check, as rows of `check`, `value` and `in_parent`."""

    def build_record(
        index: int, column: str, predicate: Column, in_parent: bool = False
    ) -> dict[str, Column]:
        value = col(column).cast(value_type)
        return {
            "check": lit(index),
            "value": value,
            "in_parent": lit(in_parent),
            "counts": predicate,
        }

    table_records = defaultdict(list)
    for index, check in checks.items():
        predicate = check.violated() if check.is_row_level else isnotnull(check.column)
        table_records[check.table].append(build_record(index, check.column, predicate))
        if check.name == RELATIONSHIPS:
            table_records[check.parent_table].append(
                build_record(index, check.parent_column, lit(True), in_parent=True)
            )

    # For tables with only row-level checks, Parquet statistics let the filter skip row groups with no violations.
    return union_all(
        tables[table]
        .filter(any_of(record["counts"] for record in records))
        .select(explode_records(records))
        .filter("counts")
        for table, records in table_records.items()
    )


def _failures_per_value(
    check_values_df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    value_counts_df = check_values_df.groupBy("check", "value").agg(
        count_if(~col("in_parent")).alias("rows"), F.max("in_parent").alias("in_parent")
    )
    row_count = col("rows")
    check_name = _value_for_check(check.name for check in checks)
    failures = (
        when(check_name == UNIQUE, (row_count > 1).cast("bigint"))
        .when(check_name == ACCEPTED_VALUES, 1)
        .when(~col("in_parent"), row_count)
    )
    return value_counts_df.select("check", failures.alias("failures"))


def _value_for_check(values: Iterable[str]) -> Column:
    """Look up the row's `check` index in `values`, which holds one value per check, in order."""
    return lit(list(values))[col("check")]
