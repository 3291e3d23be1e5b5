"""Monthly sales forecasting per region and category."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import all_not_null, explode_records
from tillhouse.functions.dates import calendar_months_between
from tillhouse.functions.money import ratio, total
from tillhouse.sources.scratch import materialize

SERIES_KEYS = ("region", "category")


def forecast_monthly_sales(
    staged: DataFrame, first_month: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast sales starting at `first_month` from earlier months, and return them alongside actuals.

    A single series is too noisy to estimate seasonality from, and one bad amount can distort a month.
    Seasonality and growth are therefore estimated from line counts pooled across all series, and applied
    to each series' trailing twelve-month line count at its long-run average sales per line. The baseline
    forecast is the mean of those twelve months.
    """
    offset = col("offset")
    monthly_totals = materialize(
        staged.filter(all_not_null(*SERIES_KEYS, "order_date"))
        .groupBy(
            *SERIES_KEYS,
            calendar_months_between(lit(first_month), "order_date").alias("offset"),
        )
        .agg(count("*").alias("lines"), total().alias("sales"))
    )
    # Collects only one row per calendar month.
    history = dict(
        monthly_totals.filter(offset < 0).groupBy(offset).agg(F.sum("lines")).collect()
    )

    is_past = offset < 0
    in_trailing_year = offset.between(-12, -1)
    sales_per_line = ratio(
        total(when(is_past, col("sales"))), F.sum(when(is_past, col("lines")))
    )
    series_stats = monthly_totals.groupBy(*SERIES_KEYS).agg(
        F.min(offset).alias("since"),
        greatest(
            sales_per_line * F.sum(when(in_trailing_year, col("lines"))), lit(0.0)
        ).alias("year"),
        zeroifnull(total(when(in_trailing_year, col("sales"))) / 12).alias("baseline"),
        array(
            *[
                total(when(offset == months_ahead, col("sales")))
                for months_ahead in range(horizon_months)
            ]
        ).alias("actual"),
    )
    forecast_rows = explode_records(
        {
            "month": add_months(lit(first_month.replace(day=1)), months_ahead),
            "actual_sales": zeroifnull(col("actual")[months_ahead]),
            "baseline_sales": col("baseline"),
            "forecast_sales": col("year")
            * forecast_volume_share(history, months_ahead),
        }
        for months_ahead in range(horizon_months)
    )
    return series_stats.filter("since < 0").select(*SERIES_KEYS, forecast_rows)


def forecast_volume_share(history: Mapping[int, int], months_ahead: int) -> float:
    """Forecast the volume at offset `months_ahead` as a share of the twelve months before month 0.

    `history` maps month offsets (-1, -2, ...) to volumes. Only complete years are used.
    """
    years = range(-(-min(history, default=0) // 12), 0)
    yearly_volumes = [
        sum(history.get(12 * year + month, 0) for month in range(12)) for year in years
    ]
    if not yearly_volumes or not all(yearly_volumes):
        return 1 / 12
    seasonal_share = sum(
        history.get(12 * year + months_ahead % 12, 0) for year in years
    ) / sum(yearly_volumes)
    annual_growth = (yearly_volumes[-1] / yearly_volumes[0]) ** (
        1 / max(len(yearly_volumes) - 1, 1)
    )
    return seasonal_share * annual_growth ** (1 + months_ahead // 12)
