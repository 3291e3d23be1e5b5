"""Deterministic money arithmetic, independent of row order.

Amounts are doubles, and a plain floating-point sum varies with task completion order. This module
sums whole dollars and the remaining micros (millionths of a dollar) separately, both exactly. Totals
are reproducible, ties are preserved, and refunds net to exactly zero, without the overhead of
decimals. This holds for up to 9 * 10^15 dollars and 9 * 10^12 rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    rint,
    signum,
    try_divide,
    when,
)

from tillhouse.functions.columns import column

MICROS_PER_UNIT = 1e6


def to_micros(amount: Column | str) -> Column:
    return rint(column(amount) * MICROS_PER_UNIT)


def total(amount: Column | str = "sales", over: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning null if there are no non-null amounts."""
    micros = to_micros(amount)
    dollars = rint(micros / MICROS_PER_UNIT)
    sums = F.sum(dollars), F.sum(
        (micros - dollars * MICROS_PER_UNIT).try_cast("bigint")
    )
    dollars, remainder = (
        sums if over is None else (sum_expr.over(over) for sum_expr in sums)
    )
    # Carry into dollars first so that the single final rounding depends only on the exact total.
    fraction = pmod(remainder, lit(int(MICROS_PER_UNIT)))
    return (
        (dollars + (remainder - fraction) / MICROS_PER_UNIT) * MICROS_PER_UNIT
        + fraction
    ) / MICROS_PER_UNIT


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    micros = to_micros(amount)
    return rint((micros + signum(micros) / 2) / (MICROS_PER_UNIT / 100))


def desc_by_cents(amount: Column | str) -> Column:
    """Return a descending sort expression on the amount in whole cents, with nulls last."""
    return to_cents(amount).desc_nulls_last()


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null on division by zero."""
    return try_divide(column(numerator).cast("double"), column(denominator))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two whole numbers to two decimal places, rounding half away from zero.

    Integer division avoids floating-point representation error, so 1.005 rounds to 1.01.
    Returns null on division by zero.
    """
    dividend, divisor = (
        F.abs(value).try_cast("decimal(33, 0)") for value in (numerator, denominator)
    )
    hundredths = when(
        divisor != 0, call_function("div", dividend * 200 + divisor, divisor * 2)
    )
    return (
        hundredths * when((numerator < 0) != (denominator < 0), -1).otherwise(1) / 100
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_ratio(to_micros(part) * 100, to_micros(whole))


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    return rounded_ratio(
        (to_micros(current) - to_micros(previous)) * 100, to_micros(previous)
    )
