"""Dashboard filter selection: an order date range, regions and categories."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from tillhouse.functions.columns import all_not_null
from tillhouse.warehouse.sales import Sales


class InvalidSelectionError(ValueError):
    """Raised when a selection has an incomplete date range, no regions or no categories."""


@dataclass(frozen=True)
class Selection:
    """Filter criteria with inclusive date bounds and exact value matching. A reversed range matches no rows."""

    start_date: date
    end_date: date
    regions: Collection[str]
    categories: Collection[str]

    def __post_init__(self) -> None:
        if not (isinstance(self.start_date, date) and isinstance(self.end_date, date)):
            raise InvalidSelectionError("Give both a start date and an end date.")
        for name, values in (
            ("regions", self.regions),
            ("categories", self.categories),
        ):
            if not values or isinstance(values, str):
                raise InvalidSelectionError(f"Give a list of one or more {name}.")

    def lines(self, sales: Sales, *columns: str) -> DataFrame:
        """Return the matching fact rows with region, category and the requested columns."""
        lines = sales.located_lines(
            "region", "category", *columns, period=(self.start_date, self.end_date)
        )
        return lines.filter(
            col("region").isin(*self.regions) & col("category").isin(*self.categories)
        )


def is_complete_filter() -> Column:
    """Return a predicate that is true when a saved filter is a valid `Selection`."""
    has_required_fields = all_not_null(
        "start_date", "end_date", "regions", "categories"
    )
    return has_required_fields & (size("regions") > 0) & (size("categories") > 0)
