"""Recency, frequency and monetary value (RFM) scoring and customer segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, greatest, lit, unix_date, when

from tillhouse.functions.dates import days_between
from tillhouse.functions.money import total, to_cents
from tillhouse.operators.ordering import ntile_columns
from tillhouse.sources.scratch import materialize

SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
SCORE_TILES = 4

# Business-defined segment labels, from highest-value to standard customers.
CHAMPION = "Champion"
LOYAL = "Client fidèle"
AT_RISK = "À risque"
STANDARD = "Standard"
SEGMENTS = (CHAMPION, LOYAL, AT_RISK, STANDARD)


def customer_measures(
    lines: DataFrame, customer_column: str = "customer_id"
) -> DataFrame:
    """Compute each customer's distinct order count, exact total spend and last order date."""
    return lines.groupBy(customer_column).agg(
        countDistinct("order_id").alias("frequency"),
        total().alias("monetary"),
        F.max("order_date").alias("last_order_date"),
    )


def with_recency(measures: DataFrame) -> DataFrame:
    """Materialize the measures and add `recency_days`, relative to the latest order across all customers."""
    materialized = materialize(measures)
    max_order_date = materialized.agg(F.max("last_order_date")).first()[0]
    return materialized.withColumn(
        "recency_days",
        days_between("last_order_date", lit(max_order_date).cast("date")),
    )


def build_ranking_exprs(prefix: str = "") -> dict[str, Column]:
    """Return the sort key for each score, using the measure columns prefixed with `prefix`.

    Lower values rank first and nulls rank last.
    """
    measure_exprs = (
        unix_date(f"{prefix}last_order_date"),
        col(f"{prefix}frequency"),
        to_cents(f"{prefix}monetary"),
    )
    return {score: -value for score, value in zip(SCORE_COLUMNS, measure_exprs)}


def build_quartile_score_exprs(
    customers: DataFrame, prefix: str = ""
) -> dict[str, Column]:
    """Return expressions for the three quartile scores, from 1 (best) to 4, over materialized `customers`."""
    return ntile_columns(
        customers, "customer_id", build_ranking_exprs(prefix), SCORE_TILES
    )


def assign_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Map the three RFM scores to a segment label."""
    return (
        when(greatest(recency, frequency, monetary) == 1, CHAMPION)
        .when(greatest(frequency, monetary) <= 2, LOYAL)
        .when(recency >= 3, AT_RISK)
        .otherwise(STANDARD)
    )


def score_customers(measures: DataFrame) -> DataFrame:
    """Add recency, the three quartile scores (1 is best) and `customer_segment` to the measures.

    Quartiles are equally sized, so tied customers may fall on either side of a boundary. Ties are
    broken by ascending customer id.
    """
    customers = with_recency(measures)
    scored = customers.withColumns(build_quartile_score_exprs(customers))
    return scored.withColumn(
        "customer_segment", assign_segment(*map(col, SCORE_COLUMNS))
    )
