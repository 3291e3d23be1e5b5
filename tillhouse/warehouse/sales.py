"""Sales fact rows joined to their dimension attributes, for use by marts and reports.

`StarSales` reads the stored star schema. `StagedSales` produces the same rows directly from staged
lines, so one-off jobs can skip generating surrogate keys that never appear in their output.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, when

from tillhouse.functions.dates import date_key_of
from tillhouse.operators.joins import (
    LookupPlan,
    broadcast_limit,
    fits_broadcast,
    lookup_join,
    measure_table_sizes,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import (
    CALENDAR_TABLE,
    CUSTOMER,
    KEYED_DIMENSIONS,
    LOCATION,
    PRODUCT,
    Dimension,
)
from tillhouse.warehouse.fact import (
    REQUIRED_FACT_COLUMNS,
    FACT_MONTH_COLUMN,
    FACT_TABLE,
    REQUIRED_LOCATION_COLUMNS,
    has_required_fact_fields,
    has_required_location_fields,
)
from tillhouse.warehouse.staging import Staging, read_staging

Period = tuple[date, date]


class Sales(ABC):
    @abstractmethod
    def lines(
        self, *columns: str, period: Period | None = None, located: bool = False
    ) -> DataFrame:
        """Return the requested columns for each fact row with an order date in `period` (inclusive).

        `columns` may include any staging column, plus `customer_key` and `product_key` for grouping.
        Customer and product attributes come from the dimension, not the source line. Rows without a
        location have nulls in all location columns and are excluded if `located` is set.
        """

    @abstractmethod
    def members(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the requested columns for each dimension member. Keys match those returned by `lines`."""

    def located_lines(self, *columns: str, period: Period | None = None) -> DataFrame:
        return self.lines(*columns, period=period, located=True)

    def for_rereading(self, *columns: str) -> Sales:
        """Return the same sales, optimized for repeated reads of at least the given columns."""
        return self


class StarSales(Sales):
    """Joins the stored fact table to only the dimensions needed for the requested columns.

    Dimension sizes and the fact table's hot keys are computed once and shared by all readers.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables
        self._sizes = measure_table_sizes(
            {d.table: tables[d.table] for d in KEYED_DIMENSIONS}
        )
        self._salted: dict[Dimension, LookupPlan] = {}
        self._planning = Lock()

    def members(self, dimension: Dimension, *columns: str) -> DataFrame:
        return self._tables[dimension.table].select(*columns)

    def lines(
        self, *columns: str, period: Period | None = None, located: bool = False
    ) -> DataFrame:
        fact = self._tables[FACT_TABLE]
        if located:
            fact = fact.filter(isnotnull(LOCATION.key))
        if period:
            start_key, end_key = map(date_key_of, period)
            fact = fact.filter(col("order_date_key").between(start_key, end_key))
            if FACT_MONTH_COLUMN in fact.columns:
                fact = fact.filter(
                    col(FACT_MONTH_COLUMN).between(start_key // 100, end_key // 100)
                )

        dimensions_to_join = [
            d for d in KEYED_DIMENSIONS if set(d.columns) & set(columns)
        ]
        date_roles = [role for role in ("order_date", "ship_date") if role in columns]
        required_columns = {
            "row_id",
            *columns,
            *(d.key for d in dimensions_to_join),
            *(f"{role}_key" for role in date_roles),
        }
        result_df = fact.select(
            *[name for name in fact.columns if name in required_columns]
        )

        for dimension in dimensions_to_join:
            dimension_df = self.members(
                dimension,
                dimension.key,
                *[name for name in dimension.columns if name in columns],
            )
            how = "left" if dimension is LOCATION and not located else "inner"
            result_df = self._plan(dimension, dimension_df).join(
                result_df, dimension_df, how
            )
        for role in date_roles:
            dates_df = self._tables[CALENDAR_TABLE].select(
                col("date_key").alias(f"{role}_key"), col("date_day").alias(role)
            )
            # Safe to broadcast: one row per calendar day, regardless of sales volume.
            result_df = result_df.join(broadcast(dates_df), f"{role}_key")
        return result_df.select(*columns)

    def _plan(self, dimension: Dimension, dimension_df: DataFrame) -> LookupPlan:
        fact = self._tables[FACT_TABLE]
        size = self._sizes[dimension.table]
        if size <= broadcast_limit(fact.sparkSession) or fits_broadcast(dimension_df):
            return LookupPlan.broadcast((dimension.key,))
        with self._planning:
            if dimension not in self._salted:
                self._salted[dimension] = LookupPlan.for_size(
                    fact, (dimension.key,), size
                )
        return self._salted[dimension]


class StagedSales(Sales):
    """Uses natural keys in place of surrogate keys, and reads dates, ship mode and location from staged lines."""

    _IDS_AS_KEYS = {CUSTOMER.key: "customer_id", PRODUCT.key: "product_id"}

    def __init__(self, staging: Staging):
        self._staging = staging

    def members(self, dimension: Dimension, *columns: str) -> DataFrame:
        lines = self._staging.lines().drop(
            *[name for name in dimension.attributes if name not in columns]
        )
        return self._with_names(dimension.members(lines), columns)

    def lines(
        self, *columns: str, period: Period | None = None, located: bool = False
    ) -> DataFrame:
        dimensions_to_join = [
            d for d in (CUSTOMER, PRODUCT) if set(d.attributes) & set(columns)
        ]
        location_columns = [name for name in columns if name in LOCATION.columns]
        source_columns = dict.fromkeys(
            [
                "row_id",
                *(d.identity[0] for d in dimensions_to_join),
                *map(self._source_of, columns),
            ]
        )
        # Dimension attributes are resolved across all staged lines, so joining them requires multiple scans.
        staged = self._reread(columns) if dimensions_to_join else self._staging.lines()

        facts = staged.filter(has_required_fact_fields())
        if period:
            facts = facts.filter(col("order_date").between(*period))
        if located:
            facts = facts.filter(has_required_location_fields())
        else:
            facts = facts.withColumns(
                {
                    name: when(has_required_location_fields(), col(name))
                    for name in location_columns
                }
            )

        result_df = facts.select(*source_columns).drop(
            *CUSTOMER.attributes, *PRODUCT.attributes
        )
        for dimension in dimensions_to_join:
            result_df = lookup_join(
                result_df,
                materialize(dimension.members(staged)),
                dimension.identity,
                traffic=facts,
            )
        return self._with_names(result_df, columns)

    def for_rereading(self, *columns: str) -> Sales:
        return StagedSales(Staging(self._reread(columns)))

    def _reread(self, columns: Sequence[str]) -> DataFrame:
        required_columns = dict.fromkeys(
            [
                "row_id",
                *REQUIRED_FACT_COLUMNS,
                *REQUIRED_LOCATION_COLUMNS,
                *map(self._source_of, columns),
            ]
        )
        return self._staging.for_rereading(*required_columns)

    def _source_of(self, name: str) -> str:
        return self._IDS_AS_KEYS.get(name, name)

    def _with_names(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.select(*[col(self._source_of(name)).alias(name) for name in columns])


def read_sales(
    spark: SparkSession, data_dir: str, through: str = "sales"
) -> StagedSales:
    """Read sales from the export in `data_dir`. See `Staging.of` for the meaning of `through`."""
    return StagedSales(read_staging(spark, data_dir, through))
