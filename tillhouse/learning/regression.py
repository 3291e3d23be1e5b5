"""Generalised linear models whose predictions are plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, exp, greatest, lit

# Minimum L2 regularisation. An extra 1 / row count is added to stabilise fits on small training sets.
L2_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on materialised training data and return the probability that `label` is true."""
    return _fit_glm(train_df, features, label.cast("double"), "binomial", default=0.5)


def fit_poisson_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a Poisson regression on materialised training data and return the non-negative expected `label`.

    Predictions and labels have the same sum over the training set, so totals are unbiased.
    """
    return _fit_glm(
        train_df, features, greatest(label, lit(0.0)), "poisson", default=0.0
    )


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    default: float,
) -> Column:
    """Fit a GLM and return its prediction, falling back to the mean for a constant label or `default` for no data."""
    row_count, label_mean, has_variance = train_df.agg(
        count("*"), avg(label), F.min(label) < F.max(label)
    ).first()
    if not has_variance:
        return lit(default if label_mean is None else label_mean)

    # Scale Poisson labels to a mean of 1, which suits the solver's initial estimate.
    label_scale = label_mean if family == "poisson" else 1.0
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    assembled = train_df.select(
        feature_vector.alias("features"), (label / label_scale).alias("label")
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=L2_PENALTY + 1 / row_count, tol=1e-4
        ).fit(assembled)
    finally:
        assembled.unpersist()

    weighted_features = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    )
    linear_predictor = sum(weighted_features, lit(model.intercept))
    return (
        label_scale * exp(linear_predictor)
        if family == "poisson"
        else 1 / (1 + exp(-linear_predictor))
    )
