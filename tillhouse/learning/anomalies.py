"""Anomaly detection on daily sales per state and per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    month,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillhouse.functions.columns import explode_records
from tillhouse.functions.money import total
from tillhouse.operators.calendar import fill_gaps
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.sales import Sales

SERIES_KEYS = ("dimension", "member")
# Prior strength: a month or weekday factor estimated from this many days is shrunk halfway to 1.
PRIOR_DAYS = 4


def detect_daily_anomalies(sales: Sales, threshold: float = 3.5) -> DataFrame:
    """Return the days whose sales are more than `threshold` standard deviations from the expected value.

    Each series is modelled as a linear trend with multiplicative month and weekday seasonality.
    A series has only one row per calendar day, so all series are fitted in parallel with window functions.
    """
    dimensions = {
        "state": concat_ws(" / ", "country", "state"),
        "category": col("category"),
    }
    exploded_keys = explode_records(
        {"dimension": lit(name), "member": value} for name, value in dimensions.items()
    )
    daily_sales = (
        sales.located_lines("country", "state", "category", "order_date", "sales")
        .select(exploded_keys, col("order_date").alias("date_day"), "sales")
        .groupBy(*SERIES_KEYS, "date_day")
        .agg(total().alias("total_sales"))
    )
    daily_sales = fill_gaps(materialize(daily_sales), SERIES_KEYS, "date_day").fillna(
        {"total_sales": 0.0}
    )

    # The first fit gives a plausible upper bound per day. The second is fitted on sales clipped to that bound,
    # so that a single outlier neither inflates the expected values nor masks other anomalies.
    actual = greatest("total_sales", lit(0.0))
    expected = col("expected_sales")
    residual = sqrt(actual) - sqrt(expected)
    upper_bound = (sqrt(expected) + threshold * _typical_deviation(residual)) ** 2
    daily_sales = _with_expected_sales(
        _with_expected_sales(daily_sales, actual), least(actual, upper_bound)
    )

    # Estimate the noise from raw differences, which also holds for sparse series with no sales on most days.
    noise_stddev = _typical_deviation(
        try_divide(col("seen") - expected, 2 * sqrt(expected))
    )
    return (
        daily_sales.withColumn("score", try_divide(residual, noise_stddev))
        .filter((F.abs("score") > threshold) & (F.abs(actual - expected) >= 0.01))
        .withColumn("direction", when(col("score") > 0, "spike").otherwise("drop"))
        .select(
            *SERIES_KEYS,
            "date_day",
            "total_sales",
            "expected_sales",
            "score",
            "direction",
        )
    )


def _with_expected_sales(daily_sales: DataFrame, amount: Column) -> DataFrame:
    """Fit trend and seasonality to `amount`, storing the fit as `expected_sales` and the input as `seen`."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    observed = col("seen")
    expected = col("expected_sales")
    day = unix_date("date_day")
    trend = (
        regr_intercept(observed, day).over(series_window)
        + regr_slope(observed, day).over(series_window) * day
    )
    daily_sales = daily_sales.withColumn("seen", amount).withColumn(
        "expected_sales", greatest(trend, avg(observed).over(series_window) / 10)
    )

    for period in (month("date_day"), weekday("date_day")):
        period_window = Window.partitionBy(*SERIES_KEYS, period)
        prior = PRIOR_DAYS * avg(expected).over(period_window)
        factor = try_divide(
            F.sum(observed).over(period_window) + prior,
            F.sum(expected).over(period_window) + prior,
        )
        daily_sales = daily_sales.withColumn("expected_sales", expected * factor)
    return daily_sales


def _typical_deviation(residual: Column) -> Column:
    """Estimate the standard deviation of a square-root-scale residual, given the day's expected sales.

    Daily sales are the sum of a random number of amounts. Their variance is assumed to be proportional to
    the expected sales to the power of 1.5, as in a Tweedie model.
    """
    scale = sqrt("expected_sales")
    return sqrt(
        scale
        * avg(try_divide(residual**2, scale)).over(Window.partitionBy(*SERIES_KEYS))
    )
