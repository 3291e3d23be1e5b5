"""Customer loyalty metrics: sales bridge, repeat purchase rate and sales concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import explode_records, so_far
from tillhouse.functions.dates import days_between
from tillhouse.functions.money import total, to_cents
from tillhouse.operators.ordering import with_running_aggregates
from tillhouse.warehouse.sales import Sales


def build_sales_bridge(sales: Sales) -> DataFrame:
    """Break down each region's year-over-year sales change into gained, grown, shrunk and lost sales.

    Customers who bought in the region in only one of the two years count as gained or lost; the rest
    count as grown or shrunk. Prior-year sales plus the four components equal the year's total.
    """
    year = F.year("order_date").cast("bigint")
    comparison_years = explode_records(
        {"order_year": year + offset, "is_prior": lit(offset > 0)} for offset in (0, 1)
    )
    amount = zeroifnull("sales")
    prior = col("before")
    current = col("after")
    components = {
        "prior_sales": prior,
        "gained_sales": when(prior.isNull(), current),
        "grown_sales": when(current > prior, current - prior),
        "shrunk_sales": when(current < prior, current - prior),
        "lost_sales": when(current.isNull(), -prior),
        "total_sales": current,
    }
    bridge_df = (
        sales.located_lines("region", "customer_key", "order_date", "sales")
        .select("*", comparison_years)
        .groupBy("region", "order_year", "customer_key")
        .agg(
            total(when(col("is_prior"), amount)).alias("before"),
            total(when(~col("is_prior"), amount)).alias("after"),
        )
        .groupBy("region", "order_year")
        .agg(
            *[zeroifnull(total(expr)).alias(name) for name, expr in components.items()],
            count_if(prior.isNull()).alias("gained_customers"),
            count_if(current.isNull()).alias("lost_customers"),
        )
    )
    # The window sees one row per region and year. Drop the year after the data ends, where all customers appear lost.
    is_observed_year = col("order_year") < F.max("order_year").over(
        Window.partitionBy()
    )
    return (
        bridge_df.withColumn("is_over", is_observed_year)
        .filter("is_over")
        .drop("is_over")
    )


def compute_repeat_purchase_curve(lines_df: DataFrame) -> DataFrame:
    """Compute the share of each yearly cohort that orders again within `weeks` of its first order.

    Recent customers have had less time to reorder (right censoring). The Kaplan-Meier estimator handles
    this by counting a customer as at risk (`waiting`) only during the weeks covered by the data.
    """
    order_dates_df = lines_df.select("customer_id", "order_date").dropna()
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    observation_end = coalesce(
        "next_date", order_dates_df.agg(F.max("order_date")).scalar()
    )
    weekly_df = (
        order_dates_df.distinct()
        .withColumns(
            {
                "visit": row_number().over(customer_window),
                "next_date": lead("order_date").over(customer_window),
            }
        )
        .filter("visit = 1")
        .withColumn("weeks", ceil(days_between("order_date", observation_end) / 7))
        .groupBy(F.year("order_date").cast("bigint").alias("cohort_year"), "weeks")
        .agg(count("*").alias("ended"), count("next_date").alias("returned"))
    )
    cohort_window = Window.partitionBy("cohort_year").orderBy("weeks")
    survival_probability = product(1 - col("returned") / col("waiting")).over(
        so_far(cohort_window)
    )
    return (
        weekly_df.withColumn(
            "waiting",
            F.sum("ended").over(
                cohort_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .filter("returned > 0")
        .select(
            "cohort_year",
            "weeks",
            "waiting",
            "returned",
            (1 - survival_probability).alias("share_returned"),
        )
    )


def compute_sales_concentration(
    sales: Sales, top_percents: Sequence[int] = (1, 10, 20)
) -> DataFrame:
    """Measure each region's sales concentration across customers with positive spend.

    Returns the Gini coefficient and the sales share of each top N% of customers (count rounded up).
    """
    customer_sales_df = (
        sales.located_lines("region", "customer_key", "sales")
        .groupBy("region", "customer_key")
        .agg(total().alias("sales"), lit(1).alias("one"))
        .filter(to_cents("sales") > 0)
    )
    ranked_df = with_running_aggregates(
        customer_sales_df,
        ["region"],
        [desc("sales"), col("customer_key")],
        totals={"customers": "one"},
    )
    position = col("position")
    customer_count = col("customers")

    def top_percent_share(percent: int) -> Column:
        return (
            total(when(100 * (position - 1) < percent * customer_count, col("sales")))
            / total()
        )

    return ranked_df.groupBy("region", "customers").agg(
        total().alias("total_sales"),
        (
            (customer_count + 1 - 2 * F.sum(position * col("sales")) / total())
            / customer_count
        ).alias("gini"),
        *[
            top_percent_share(percent).alias(f"top_{percent}_pct_share")
            for percent in top_percents
        ],
    )
