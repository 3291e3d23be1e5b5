"""Jobs that run the models on a data directory. Predictive jobs hold out the latest data or some products."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from tillhouse.learning import (
    anomalies,
    clusters,
    delays,
    filing,
    forecast,
    outlook,
    recommendations,
)
from tillhouse.sources.tables import read_order_lines
from tillhouse.warehouse.dimensions import PRODUCT
from tillhouse.warehouse.sales import read_sales
from tillhouse.warehouse.staging import read_staged_lines

# Default end date of the training data (inclusive).
CUTOFF = date(2024, 6, 30)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters by recency, frequency and spend."""
    return clusters.cluster_customers(read_sales(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each customer's probability of not ordering in the six months after the cutoff."""
    return outlook.predict_churn_risk(read_staged_lines(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each customer's spend in the six months after the cutoff."""
    return outlook.forecast_customer_value(read_staged_lines(spark, data_dir), cutoff)


def monthly_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast sales per region and category for six months after the last full month as of the cutoff."""
    return forecast.forecast_monthly_sales(
        read_staged_lines(spark, data_dir), cutoff + timedelta(days=1)
    )


def ship_delay_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the shipping delay of each line ordered on or after `first_day`."""
    return delays.predict_delays(
        read_staged_lines(spark, data_dir, through="sub_category"), first_day
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products to each customer that they had not purchased by the cutoff."""
    return recommendations.recommend_products(read_order_lines(spark, data_dir), cutoff)


def product_sub_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sub-categories for unlabelled products and a holdout set of ids ending in 0 or 5."""
    products = PRODUCT.members(
        read_staged_lines(spark, data_dir, through="product_name")
    )
    return filing.predict_sub_categories(
        products, held_out=substring("product_id", -1, 1).isin("0", "5")
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which sales for a state or category were far above or below the expected value."""
    return anomalies.detect_daily_anomalies(read_sales(spark, data_dir))
