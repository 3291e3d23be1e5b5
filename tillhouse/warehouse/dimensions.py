"""Dimension tables of the star schema, derived from staged lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    least,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

from tillhouse.functions.columns import ascending
from tillhouse.functions.dates import date_key, iso_year
from tillhouse.operators.ordering import number_rows


@dataclass(frozen=True)
class Dimension:
    """A dimension with a dense surrogate key.

    The `identity` columns form the natural key and define the sort order for assigning surrogate
    keys. Nulls are kept as regular values so that the quality checks can detect them.
    """

    table: str
    key: str
    identity: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.identity)

    def members(self, lines: DataFrame) -> DataFrame:
        """Return one row per natural key, resolving conflicts by taking the max of each attribute.

        Attributes missing from `lines` are omitted.
        """
        columns = [name for name in self.columns if name in lines.columns]
        attribute_aggs = [
            F.max(name).alias(name) for name in self.attributes if name in columns
        ]
        if not attribute_aggs:
            return lines.select(*columns).distinct()
        # Spark uses a sort aggregate for `max` on strings, so deduplicate first to shrink the sort.
        # Use a filtered count because the optimizer would drop a plain `distinct` as redundant.
        distinct_rows = lines.groupBy(*columns).count().filter("count > 0")
        return (
            distinct_rows.groupBy(*self.identity).agg(*attribute_aggs).select(*columns)
        )

    def assign_keys(self, members: DataFrame, after: int = 0) -> DataFrame:
        return number_rows(members, ascending(*self.identity), self.key, after)

    def build(self, staged: DataFrame) -> DataFrame:
        return self.assign_keys(self.members(staged))


CUSTOMER = Dimension(
    table="dim_customer",
    key="customer_key",
    identity=("customer_id",),
    columns=("customer_id", "customer_name", "segment"),
)
PRODUCT = Dimension(
    table="dim_product",
    key="product_key",
    identity=("product_id",),
    columns=("product_id", "product_name", "category", "sub_category"),
)
LOCATION = Dimension(
    table="dim_location",
    key="location_key",
    identity=("country", "region", "state", "city", "postal_code"),
    columns=("city", "state", "postal_code", "region", "country"),
)
SHIP_MODE = Dimension(
    table="dim_ship_mode",
    key="ship_mode_key",
    identity=("ship_mode",),
    columns=("ship_mode",),
)
KEYED_DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, SHIP_MODE)

CALENDAR_TABLE = "dim_date"


def get_date_range(lines: DataFrame) -> DataFrame:
    """Return a single row with `first_day` and `last_day` across both order and ship dates."""
    date_columns = ("order_date", "ship_date")
    return lines.agg(
        F.min(least(*date_columns)).alias("first_day"),
        F.max(greatest(*date_columns)).alias("last_day"),
    )


def calendar(date_range: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day in the range, including days without sales."""
    day = explode(sequence("first_day", "last_day"))
    return date_range.select(day.alias("date_day")).select(
        date_key("date_day").alias("date_key"),
        "date_day",
        year("date_day").cast("bigint").alias("year"),
        quarter("date_day").cast("bigint").alias("quarter"),
        month("date_day").cast("bigint").alias("month"),
        dayofmonth("date_day").cast("bigint").alias("day"),
        date_format("date_day", "EEEE").alias("day_name"),
        (dayofweek("date_day") - 1).cast("bigint").alias("day_of_week"),
        iso_year("date_day").cast("bigint").alias("iso_year"),
        weekofyear("date_day").cast("bigint").alias("iso_week"),
    )


def build_calendar(staged: DataFrame) -> DataFrame:
    return calendar(get_date_range(staged))
