"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    dayofmonth,
    extract,
    lit,
    month,
    trunc,
    weekday,
    year,
)

from tillhouse.functions.columns import column


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(column(day), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("bigint")


def ship_delay() -> Column:
    """Return the days from order to shipment, negative if `ship_date` precedes `order_date`."""
    return days_between("order_date", "ship_date")


def date_key(day: Column | str) -> Column:
    """Return the date's key in the calendar dimension, a yyyyMMdd integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_key_of(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def iso_year(day: Column | str) -> Column:
    return extract(lit("YEAROFWEEK"), day)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the ISO week."""
    return date_sub(day, weekday(day))
