"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    call_function,
    col,
    explode,
    getbit,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(exprs: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in exprs.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, the warehouse's standard ordering."""
    return [asc_nulls_last(name) for name in names]


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative window frame, from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each row into one row per record in a `select`. All records must have the same fields."""
    return inline(array(*[struct(*named(record)) for record in records]))


def set_bit_positions(mask: Column | str) -> Column:
    """Return an ascending array of the zero-based positions of the set bits in a bigint."""
    return F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(mask, bit) == 1)


def explode_set_bits(mask: str) -> Column:
    """Explode a bigint into one row per set bit, with its zero-based position. Use in a `select`."""
    return explode(set_bit_positions(mask))


def single_bit_mask(position: Column | str) -> Column:
    """Return a bigint bitmask with only the bit at `position` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), column(position).cast("int")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
