"""Order backlog and shipping delay metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    when,
    year,
)

from tillhouse.functions.columns import all_not_null, earlier, explode_records, so_far
from tillhouse.functions.dates import ship_delay
from tillhouse.operators.calendar import fill_gaps
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.sales import Sales


def compute_backlog(staged_df: DataFrame) -> DataFrame:
    """Count ordered lines, shipped lines, open lines and open orders per region and day.

    Uses a running sum of deltas (+1 when ordered, -1 when shipped) to avoid exploding each line into
    one row per open day. Orders work the same way, with intervals trimmed so overlaps count once.
    """
    intervals_df = (
        staged_df.withColumn("ship_date", coalesce("ship_date", lit(date.max)))
        .filter(
            all_not_null("region", "order_date")
            & (col("ship_date") >= col("order_date"))
        )
        .groupBy("region", "order_id", "order_date", "ship_date")
        .agg(count("*").alias("lines"))
    )
    # An order has at most one row per (order_date, ship_date) here, regardless of its line count.
    max_prior_ship_date = F.max("ship_date").over(
        earlier(Window.partitionBy("region", "order_id").orderBy("order_date"))
    )
    intervals_df = intervals_df.withColumn(
        "uncovered_from", greatest("order_date", max_prior_ship_date)
    )
    order_delta = (
        isnotnull("order_id") & (col("uncovered_from") < col("ship_date"))
    ).cast("bigint")

    counter_cols = ("ordered_lines", "shipped_lines", "order_change")

    def build_event(date_col: str, **counts: Column) -> dict[str, Column]:
        return {"date_day": col(date_col)} | {
            name: counts.get(name, lit(0)) for name in counter_cols
        }

    events = explode_records(
        [
            build_event("order_date", ordered_lines=col("lines")),
            build_event("uncovered_from", order_change=order_delta),
            build_event(
                "ship_date", shipped_lines=col("lines"), order_change=-order_delta
            ),
        ]
    )
    daily_events = intervals_df.select("region", events).groupBy("region", "date_day")
    daily_events = materialize(
        daily_events.agg(*[F.sum(name).alias(name) for name in counter_cols])
    )

    running_window = so_far(Window.partitionBy("region").orderBy("date_day"))
    return (
        fill_gaps(
            daily_events,
            ["region"],
            "date_day",
            span=daily_events.filter("ordered_lines > 0"),
        )
        .fillna(0)
        .withColumn(
            "open_lines",
            F.sum(col("ordered_lines") - col("shipped_lines")).over(running_window),
        )
        .withColumn("open_orders", F.sum("order_change").over(running_window))
        .drop("order_change")
    )


def compute_delay_percentiles(
    sales: Sales, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact delay percentiles per ship mode, region and year from a histogram of delays in days."""
    group_cols = ["ship_mode", "region", "order_year"]
    histogram_df = (
        sales.located_lines("ship_mode", "region", "order_date", "ship_date")
        .withColumn("order_year", year("order_date").cast("bigint"))
        .groupBy(*group_cols, ship_delay().alias("delay"))
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(
                    so_far(Window.partitionBy(*group_cols).orderBy("delay"))
                ),
                "lines": F.sum("count").over(Window.partitionBy(*group_cols)),
            }
        )
    )

    def delay_at_percentile(percentile: int) -> Column:
        return F.min(
            when(100 * col("through") >= percentile * col("lines"), col("delay"))
        )

    return histogram_df.groupBy(*group_cols, "lines").agg(
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias(
            "negative_lines"
        ),
        *[
            delay_at_percentile(percentile).alias(f"p{percentile}_days")
            for percentile in percentiles
        ],
    )
