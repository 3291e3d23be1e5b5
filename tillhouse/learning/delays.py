"""Shipping delay prediction for order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
    rint,
    weekday,
    zeroifnull,
)

from tillhouse.functions.columns import named
from tillhouse.functions.dates import ship_delay
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Prior strength: an effect estimated from this many lines is shrunk by half.
PRIOR_LINES = 20
# Delays above this quantile are treated as outliers and clipped to it for training.
INLIER_SHARE = 0.99


def predict_delays(staged: DataFrame, first_day: date) -> DataFrame:
    """Return predicted and actual delays for lines ordered on or after `first_day`, training on earlier ones.

    The prediction is the ship mode's mean plus additive effects for location, month, weekday and
    sub-category, all estimated per ship mode in one aggregation. Unseen feature values have no effect.
    """
    features = {
        "place": concat_ws("/", "country", "state"),
        "month": month("order_date").cast("string"),
        "weekday": weekday("order_date").cast("string"),
        "goods": col("sub_category"),
    }
    lines = materialize(
        staged.filter(isnotnull("ship_mode") & (ship_delay() >= 0)).select(
            "row_id",
            "order_date",
            "ship_mode",
            ship_delay().alias("actual_days"),
            *named(features),
        )
    )
    is_train = col("order_date") < first_day
    train_df = lines.filter(is_train)
    test_df = lines.filter(~is_train)
    median_delay, delay_cap = train_df.agg(
        percentile_approx("actual_days", [0.5, INLIER_SHARE])
    ).first()[0] or (0, 0)

    feature_stats = materialize(
        train_df.unpivot(
            ["ship_mode", "actual_days"], list(features), "factor", "value"
        )
        .groupBy("ship_mode", "factor", "value")
        .agg(
            count("*").alias("lines"),
            F.sum(least("actual_days", lit(delay_cap))).alias("days"),
        )
    )
    ship_mode_means = materialize(
        feature_stats.groupBy("ship_mode").agg(
            (F.sum("days") / F.sum("lines")).alias("usual")
        )
    )

    predictions = lookup_join(test_df, ship_mode_means, "ship_mode", "left").withColumn(
        "expected", coalesce("usual", lit(median_delay))
    )
    effect = zeroifnull(
        (col("days") - col("lines") * col("usual")) / (col("lines") + PRIOR_LINES)
    )
    for feature in features:
        feature_lookup = (
            feature_stats.filter(col("factor") == feature)
            .drop("factor")
            .withColumnRenamed("value", feature)
        )
        predictions = lookup_join(
            predictions, feature_lookup, ["ship_mode", feature], "left", traffic=test_df
        )
        predictions = predictions.withColumn("expected", col("expected") + effect).drop(
            "lines", "days"
        )
    rounded_days = greatest(rint("expected"), lit(0.0))
    return predictions.select(
        "row_id", "actual_days", rounded_days.alias("predicted_days")
    )
