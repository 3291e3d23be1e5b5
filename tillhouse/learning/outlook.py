"""Customer churn and spend predictions for the months after a cutoff date.

The models are trained on a snapshot from one year earlier, whose labels are known by the
cutoff and cover the same season. Lines after the cutoff only supply the actuals for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_add,
    greatest,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import all_not_null, explode_records
from tillhouse.functions.dates import days_between
from tillhouse.functions.money import total
from tillhouse.learning.regression import (
    fit_poisson_regression,
    fit_logistic_regression,
)
from tillhouse.sources.scratch import materialize

LOOKBACK_DAYS = (90, 365)


def predict_churn_risk(
    staged: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return each customer's probability of not ordering within the horizon, and the actual outcome."""
    train_df, test_df = _build_snapshots(staged, cutoff, horizon_months)
    probability = fit_logistic_regression(
        train_df, _activity_features(), col("churned")
    )
    return test_df.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def forecast_customer_value(
    staged: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return each customer's predicted spend over the horizon, alongside past and actual spend."""
    train_df, test_df = _build_snapshots(staged, cutoff, horizon_months)
    log_spend_per_day = log1p(greatest("past_sales", lit(0)) / col("order_days"))
    prediction = fit_poisson_regression(
        train_df, [*_activity_features(), log_spend_per_day], col("actual_sales")
    )
    return test_df.select(
        "customer_id", "past_sales", "actual_sales", prediction.alias("predicted_sales")
    )


def _build_snapshots(
    staged: DataFrame, cutoff: date, horizon_months: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer features and labels as of a year before the cutoff (train) and as of the cutoff (test)."""
    if not 1 <= horizon_months <= 12:
        raise ValueError(
            "The outlook must be 1 to 12 months, so that last year's is over by the cut-off."
        )
    snapshot_dates = explode_records(
        {
            "is_example": lit(months_back > 0),
            "as_of": add_months(lit(cutoff), -months_back),
        }
        for months_back in (12, 0)
    )
    age_days = days_between("order_date", "as_of")
    is_past = age_days >= 0
    in_horizon = ~is_past & (
        col("order_date") < add_months(date_add("as_of", 1), horizon_months)
    )
    snapshots = materialize(
        staged.filter(all_not_null("customer_id", "order_date"))
        .groupBy("customer_id", "order_date")
        .agg(total().alias("sales"))
        .select("*", snapshot_dates)
        .groupBy("customer_id", "is_example")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(is_past).alias("order_days"),
            *[
                count_if(is_past & (age_days < days)).alias(f"order_days_{days}")
                for days in LOOKBACK_DAYS
            ],
            zeroifnull(total(when(is_past, col("sales")))).alias("past_sales"),
            zeroifnull(total(when(in_horizon, col("sales")))).alias("actual_sales"),
            (count_if(in_horizon) == 0).alias("churned"),
        )
        .filter("order_days > 0")
    )
    return snapshots.filter("is_example"), snapshots.filter("not is_example")


def _activity_features() -> list[Column]:
    recency = col("recency_days")
    order_days = col("order_days")
    # Order days per day of the active period; adding 90 days smooths the rate for customers with few orders.
    order_rate = order_days / (col("tenure_days") - recency + 90)
    return [
        recency / 365,
        log1p(recency),
        log(order_days),
        log(order_rate),
        log1p(recency * order_rate),
        *[log1p(f"order_days_{days}") for days in LOOKBACK_DAYS],
    ]
