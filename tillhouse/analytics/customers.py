"""Customer acquisition, retention and segment migration.

The data can be heavily skewed towards one customer. Per-customer windows therefore operate on one row
per calendar day or month, and running aggregates over a customer's orders are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import all_not_null, explode_records, so_far
from tillhouse.functions.dates import days_between, month_start, calendar_months_between
from tillhouse.functions.money import MICROS_PER_UNIT, to_micros, total
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.ordering import with_running_aggregates
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import rfm
from tillhouse.warehouse.sales import Sales


def build_segment_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment; `valid_to` is exclusive."""
    daily_df = (
        staged_df.filter(all_not_null("customer_id", "order_date", "segment"))
        .groupBy("customer_id", "order_date")
        .agg(F.max("segment").alias("segment"), count("*").alias("lines"))
    )
    customer_window = Window.partitionBy("customer_id")
    date_window = customer_window.orderBy("order_date")
    versions_df = (
        daily_df.withColumn(
            "starts", ~col("segment").eqNullSafe(lag("segment").over(date_window))
        )
        .withColumn("version", count_if("starts").over(so_far(date_window)))
        .groupBy("customer_id", "version", "segment")
        .agg(F.min("order_date").alias("valid_from"), F.sum("lines").alias("lines"))
        .withColumn(
            "valid_to", lead("valid_from").over(customer_window.orderBy("version"))
        )
    )
    is_current = isnull("valid_to").alias("is_current")
    return versions_df.select(
        "customer_id",
        "version",
        "segment",
        "valid_from",
        "valid_to",
        is_current,
        "lines",
    )


def compute_cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by first order month."""
    activity_df = (
        lines_df.filter(all_not_null("customer_id", "order_date"))
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"))
    )
    return (
        fill_gaps(materialize(activity_df), ["cohort_month"], "month", step="1 month")
        .filter("month >= cohort_month")
        .select(
            "cohort_month",
            calendar_months_between("cohort_month", "month")
            .cast("bigint")
            .alias("months_since"),
            F.max("active_customers")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            zeroifnull("active_customers").alias("active_customers"),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def build_order_sequence(sales: Sales) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and cumulative spend."""
    orders_df = (
        sales.lines("customer_id", "order_id", "order_date", "sales")
        .filter(isnotnull("order_id"))
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.sum(to_micros("sales")).alias("value"),
        )
    )
    return with_running_aggregates(
        orders_df,
        ["customer_id"],
        [col("order_date"), col("order_id")],
        position="order_number",
        sums={"spent": "value"},
        previous={"previous_date": "order_date"},
    ).select(
        "customer_id",
        "order_id",
        "order_date",
        (col("value") / MICROS_PER_UNIT).alias("order_value"),
        "order_number",
        days_between("previous_date", "order_date").alias("days_since_previous"),
        (col("spent") / MICROS_PER_UNIT).alias("lifetime_sales"),
    )


def compute_segment_migration(sales: Sales, baseline_date: date) -> DataFrame:
    """Count customers by their RFM segment as of `baseline_date` and their current RFM segment."""
    in_baseline = col("order_date") <= baseline_date
    customers_df = materialize(
        sales.lines("customer_id", "order_id", "order_date", "sales")
        .groupBy("customer_id", "order_id")
        .agg(
            total().alias("sales"),
            F.max("order_date").alias("day"),
            total(when(in_baseline, col("sales"))).alias("then_sales"),
            F.max(when(in_baseline, col("order_date"))).alias("then_day"),
        )
        .groupBy("customer_id")
        .agg(
            *[
                measure
                for prefix in ("", "then_")
                for measure in (
                    count_if(all_not_null("order_id", f"{prefix}day")).alias(
                        f"{prefix}frequency"
                    ),
                    total(f"{prefix}sales").alias(f"{prefix}monetary"),
                    F.max(f"{prefix}day").alias(f"{prefix}last_order_date"),
                )
            ]
        )
    )
    is_existing_customer = isnotnull("then_last_order_date")
    scores = run_concurrently(
        customers_df.sparkSession,
        {
            "then": lambda: rfm.build_quartile_score_exprs(
                customers_df.filter(is_existing_customer), "then_"
            ).values(),
            "now": lambda: rfm.build_quartile_score_exprs(customers_df).values(),
        },
    )
    return customers_df.groupBy(
        when(is_existing_customer, rfm.assign_segment(*scores["then"]))
        .otherwise("New")
        .alias("from_segment"),
        rfm.assign_segment(*scores["now"]).alias("to_segment"),
    ).agg(count("*").alias("customers"))


def count_rolling_active_customers(
    lines_df: DataFrame, lookback_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Return daily new customer counts and exact active customer counts for each rolling window.

    Each order date starts an active interval that ends after the lookback period or on the customer's next
    order date, whichever comes first. A customer's intervals never overlap, so a running sum of start (+1)
    and end (-1) events gives a distinct count.
    """
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    order_dates_df = (
        lines_df.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumns(
            {
                "is_first": lag("order_date").over(date_window).isNull().cast("int"),
                "next_date": lead("order_date").over(date_window),
            }
        )
    )

    active_cols = {days: f"active_{days}d" for days in lookback_days}
    start_event = {"date_day": col("order_date"), "new_customers": col("is_first")}
    events = [start_event | {name: lit(1) for name in active_cols.values()}]
    for expiry_days in lookback_days:
        end_event = {
            "date_day": least(date_add("order_date", expiry_days), "next_date"),
            "new_customers": lit(None),
        }
        events.append(
            end_event
            | {
                name: lit(-1 if days == expiry_days else 0)
                for days, name in active_cols.items()
            }
        )

    sum_exprs = [
        F.sum(name).alias(name) for name in ("new_customers", *active_cols.values())
    ]
    daily_deltas_df = materialize(
        order_dates_df.select(explode_records(events))
        .groupBy("date_day")
        .agg(*sum_exprs)
    )
    calendar_df = fill_gaps(
        daily_deltas_df,
        [],
        "date_day",
        span=daily_deltas_df.filter(isnotnull("new_customers")),
    ).fillna(0)
    cumulative_window = so_far(Window.orderBy("date_day"))
    return calendar_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in active_cols.values()}
    )
