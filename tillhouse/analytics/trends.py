"""Sales time series. Window functions run over daily or monthly aggregates, never over order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    countDistinct,
    lag,
    least,
    lit,
    row_number,
    weekday,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.columns import so_far
from tillhouse.functions.dates import iso_year, month_start, week_start
from tillhouse.functions.money import growth_percent, total
from tillhouse.operators.calendar import fill_gaps
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.sales import Sales


def compute_category_growth(sales: Sales) -> DataFrame:
    """Compute year-to-date sales and year-over-year growth per region and category for every month."""
    group_cols = ["region", "category"]
    monthly_df = (
        sales.located_lines(*group_cols, "order_date", "sales")
        .groupBy(*group_cols, month_start("order_date").alias("month"))
        .agg(total().alias("total_sales"))
    )
    year_window = Window.partitionBy(*group_cols, year("month")).orderBy("month")
    return (
        fill_gaps(materialize(monthly_df), group_cols, "month", step="1 month")
        .fillna({"total_sales": 0.0})
        .withColumn("ytd_sales", total("total_sales", so_far(year_window)))
        .withColumn(
            "prior_year_sales",
            lag("total_sales", 12).over(
                Window.partitionBy(*group_cols).orderBy("month")
            ),
        )
        .withColumn("yoy_growth_pct", growth_percent("total_sales", "prior_year_sales"))
    )


def compute_moving_averages(
    sales: Sales, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily sales and trailing moving averages per state. Days without sales count as 0."""
    group_cols = ["country", "state"]
    daily_df = (
        sales.located_lines(*group_cols, "order_date", "order_id", "sales")
        .groupBy(*group_cols, col("order_date").alias("date_day"))
        .agg(
            total().alias("total_sales"),
            countDistinct("order_id").alias("total_orders"),
        )
    )
    state_window = Window.partitionBy(*group_cols).orderBy("date_day")
    day_number = row_number().over(state_window)
    moving_averages = {
        f"avg_{size}d": total("total_sales", state_window.rowsBetween(1 - size, 0))
        / least(day_number, lit(size))
        for size in window_sizes
    }
    return (
        fill_gaps(materialize(daily_df), group_cols, "date_day")
        .fillna(0)
        .withColumns(moving_averages)
    )


def aggregate_weekly_by_segment(sales: Sales) -> DataFrame:
    """Aggregate sales, weekend sales, orders and customers per ISO week and customer segment."""
    weekly_df = (
        sales.lines("order_date", "segment", "order_id", "customer_key", "sales")
        .groupBy("segment", week_start("order_date").alias("week_start"))
        .agg(
            total().alias("total_sales"),
            total(when(weekday("order_date") >= 5, col("sales"))).alias(
                "weekend_sales"
            ),
            countDistinct("order_id").alias("total_orders"),
            countDistinct("customer_key").alias("total_customers"),
        )
    )
    return weekly_df.select(
        iso_year("week_start").cast("bigint").alias("iso_year"),
        weekofyear("week_start").cast("bigint").alias("iso_week"),
        "*",
    )
