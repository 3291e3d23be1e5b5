"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.samples import line, make_lines_df, make_staged_sales
from tillhouse.learning import (
    anomalies,
    clusters,
    delays,
    filing,
    forecast,
    outlook,
    queries,
    recommendations,
    regression,
)
from tillhouse.learning.queries import CUTOFF
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.sql import MART_CUSTOMER_SUMMARY, STAGED, STAR
from tillhouse.warehouse.staging import read_staged_lines

OUTCOMES_SQL = f"""{STAGED}
select customer_id, date '{CUTOFF}' - max(order_date) filter (past) as recency_days, not bool_or(later) as churned,
    coalesce(sum(amount) filter (past), 0)::double as past_sales,
    coalesce(sum(amount) filter (later), 0)::double as actual_sales
from (select *, order_date <= '{CUTOFF}' as past, not past and order_date <= '2024-12-31' as later from staged)
where customer_id is not null group by customer_id having bool_or(past)"""


def table(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_clusters_are_compact_and_converged(spark, large_dir):
    customers = table(queries.customer_clusters(spark, large_dir))
    expected_sql = f"select customer_id, recency_days, frequency, greatest(monetary, 0) from ({MART_CUSTOMER_SUMMARY})"
    assert_same_rows(
        customers.drop(columns="cluster").values,
        fetch_sql_rows(expected_sql, large_dir),
    )

    features = np.log1p(customers[list(clusters.RFM_FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.cluster).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.monetary.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.35 * (features.values**2).sum()


@pytest.mark.parametrize(
    "amounts, used", [([5.0, 5.0], {0}), ([5.0, -5.0, None], {0, 1})]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, amounts, used):
    rows = [
        line(index, customer_id=str(index), sales=amount)
        for index, amount in enumerate(amounts)
    ]
    assert (
        set(table(clusters.cluster_customers(make_staged_sales(spark, *rows))).cluster)
        == used
    )


def test_churn_model_meets_auc_and_brier_score_thresholds(spark, medium_dir):
    customers = table(queries.churn_risk(spark, medium_dir))
    assert_same_rows(
        customers.values[:, :3],
        [row[:3] for row in fetch_sql_rows(OUTCOMES_SQL, medium_dir)],
    )
    churned = customers.churned
    probability = customers.churn_probability
    assert probability.between(0, 1).all()
    assert (
        probability[churned].values[:, None] > probability[~churned].values
    ).mean() >= 0.85
    assert ((probability - churned) ** 2).mean() <= 0.6 * churned.var(ddof=0)


def test_customer_value_forecast_approximates_actual_ranking_and_total(
    spark, large_dir
):
    customers = table(queries.customer_value_forecast(spark, large_dir))
    assert_same_rows(
        customers.values[:, :3],
        [(row[0], *row[3:]) for row in fetch_sql_rows(OUTCOMES_SQL, large_dir)],
    )
    assert (customers.predicted_sales >= 0).all()
    assert customers.predicted_sales.rank().corr(customers.actual_sales.rank()) >= 0.6
    assert customers.predicted_sales.sum() == pytest.approx(
        customers.actual_sales.sum(), rel=0.15
    )


def test_monthly_forecast_beats_trailing_12_month_mean_baseline(spark, large_dir):
    forecasts = table(queries.monthly_sales_forecast(spark, large_dir))
    expected_sql = f"""{STAGED}
    select region, category, target, coalesce(sum(amount) filter (month = target), 0)::double,
        coalesce(sum(amount) filter (order_date between '2023-07-01' and '{CUTOFF}'), 0) / 12
    from (select *, make_date(2024, unnest(range(7, 13)), 1) as target from staged)
    where region is not null and category is not null group by all having min(order_date) <= '{CUTOFF}'"""
    assert_same_rows(forecasts.values[:, :5], fetch_sql_rows(expected_sql, large_dir))
    errors = (
        forecasts[["forecast_sales", "baseline_sales"]]
        .sub(forecasts.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert (
        forecasts.forecast_sales >= 0
    ).all() and errors.forecast_sales <= 0.6 * errors.baseline_sales


def test_forecast_extrapolates_seasonality_and_trend():
    history = {
        month: (1 + month % 12) * 2 ** (3 + month // 12) for month in range(-30, 0)
    }
    assert forecast.forecast_volume_share(history, 4) == pytest.approx(2 * 5 / 78)
    assert forecast.forecast_volume_share({-3: 5}, 4) == 1 / 12


def test_delay_model_beats_ship_mode_median_baseline(spark, medium_dir):
    predictions = table(queries.ship_delay_model(spark, medium_dir))
    expected_sql = f"""{STAGED},
    used as (select *, ship_date - order_date as days from staged where ship_mode is not null and days >= 0)
    select row_id, days, median(days) filter (year(order_date) < 2024) over (partition by ship_mode)
    from used qualify year(order_date) >= 2024"""
    expected = fetch_sql_rows(expected_sql, medium_dir)
    assert sorted(zip(predictions.row_id, predictions.actual_days)) == sorted(
        row[:2] for row in expected
    )
    assert (predictions.predicted_days >= 0).all()
    baseline_error = sum(abs(days - median) for _, days, median in expected)
    assert (
        predictions.predicted_days - predictions.actual_days
    ).abs().sum() <= 0.75 * baseline_error


@pytest.mark.parametrize("folder, gain", [("medium_dir", 1.6), ("awkward_dir", 0)])
def test_recommendations_are_complete_exclude_past_purchases_and_beat_popularity_baseline(
    spark, request, folder, gain
):
    data_dir = request.getfixturevalue(folder)
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    buyers = defaultdict(set)
    for row in fetch_sql_rows(
        "select customer_id, product_id, order_date from order_lines", data_dir
    ):
        if None not in row:
            customer, product, order_date = row
            (past_purchases if order_date <= CUTOFF else future_purchases)[
                customer
            ].add(product)
            if order_date <= CUTOFF:
                buyers[product].add(customer)
    best_sellers = sorted(buyers, key=lambda product: (-len(buyers[product]), product))

    recommended = defaultdict(list)
    for customer, position, product in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommended[customer].append(product)
        assert (
            position == len(set(recommended[customer]))
            and product in buyers
            and product not in past_purchases[customer]
        )
    baseline = {
        customer: [p for p in best_sellers if p not in products][:10]
        for customer, products in past_purchases.items()
    }
    assert all(
        len(recommended[customer]) == len(products)
        for customer, products in baseline.items()
    )
    hits, baseline_hits = (
        sum(len(future_purchases[c].intersection(ps)) for c, ps in rankings.items())
        for rankings in (recommended, baseline)
    )
    assert hits >= gain * baseline_hits


def test_customer_with_over_1000_products_gets_recommendations_from_similar_customers(
    spark,
):
    """Three accounts buy nearly the same 1,500 tools; the best sellers come from an unrelated customer segment."""
    tool_purchases = [
        (f"shop {shop}", f"tool {tool}")
        for shop in range(3)
        for tool in range(1_500 - 4 * (shop == 0))
    ]
    snack_purchases = [
        (f"office {office}", f"snack {snack}")
        for office in range(9)
        for snack in range(20)
    ]
    rows = [
        line(0, customer_id=customer, product_id=product)
        for customer, product in tool_purchases + snack_purchases
    ]
    recommendations_df = recommendations.recommend_products(
        make_lines_df(spark, rows), CUTOFF
    )
    recommended = sorted(recommendations_df.where("customer_id = 'shop 0'").collect())
    assert {row.product_id for row in recommended[:4]} == {
        f"tool {tool}" for tool in range(1_496, 1_500)
    }
    assert [row.product_id[:5] for row in recommended[4:]] == ["snack"] * 6


def test_logistic_regression_fits_small_training_set(spark):
    training_df = materialize(spark.range(4))
    probability = regression.fit_logistic_regression(
        training_df, [col("id"), lit(1)], col("id") > 1
    )
    first, second, third, fourth = (
        row[1] for row in sorted(training_df.select("id", probability).collect())
    )
    assert 0.01 < first < second < 0.5 < third < fourth < 0.99


def test_token_seen_once_can_determine_sub_category(spark):
    products = {
        "a": ("red pen", "Pens"),
        "b": ("blue pen", "Pens"),
        "c": ("red tankard", "Mugs"),
        "d": ("tankard", None),
    }
    rows = [
        line(0, product_id=product_id, product_name=name, sub_category=label)
        for product_id, (name, label) in products.items()
    ]
    assert_same_rows(
        filing.predict_sub_categories(make_lines_df(spark, rows), lit(False)),
        [("d", None, "Mugs")],
    )


def test_products_are_classified_by_name(spark, large_dir):
    products = table(queries.product_sub_category_model(spark, large_dir))
    expected_sql = f"""{STAR} select product_id, sub_category from dim_product
        where product_id || product_name is not null and (sub_category is null or product_id[-1] in ('0', '5'))"""
    assert_same_rows(products.values[:, :2], fetch_sql_rows(expected_sql, large_dir))
    assert products.predicted_sub_category.notna().all()
    labelled = products.dropna()
    assert (
        labelled.actual_sub_category == labelled.predicted_sub_category
    ).mean() >= 0.8


@pytest.mark.parametrize(
    "held_out, expected", [("product_id = 'b'", {"Pens"}), ("true", {None})]
)
def test_classifier_handles_one_or_zero_training_examples(spark, held_out, expected):
    rows = [
        line(1, product_id="a", product_name=""),
        line(2, product_id="b", sub_category="Never learned"),
    ]
    predictions_df = filing.predict_sub_categories(
        make_lines_df(spark, rows), expr(held_out)
    )
    assert set(table(predictions_df).predicted_sub_category) == expected


@pytest.mark.parametrize(
    "predict",
    [
        lambda df: outlook.predict_churn_risk(df, CUTOFF).select(
            "customer_id", F.round("churn_probability", 6)
        ),
        lambda df: outlook.forecast_customer_value(df, CUTOFF).select(
            "customer_id", F.round("predicted_sales", 3)
        ),
        lambda df: forecast.forecast_monthly_sales(df, date(2024, 7, 1)).drop(
            "actual_sales"
        ),
        lambda df: recommendations.recommend_products(df, CUTOFF),
    ],
    ids=["churn", "value", "forecast", "recommendations"],
)
def test_data_after_cutoff_does_not_leak_into_predictions(spark, small_dir, predict):
    staged_df = materialize(read_staged_lines(spark, small_dir))
    assert_same_rows(
        predict(staged_df), predict(staged_df.where(col("order_date") <= CUTOFF))
    )


def test_delay_model_handles_unseen_categories_without_leaking_ship_date(spark):
    holdout_dates = {"order_date": date(2024, 5, 5), "ship_date": date(2024, 6, 4)}
    rows = [
        line(1),
        line(2, state=None, sub_category=None, **holdout_dates),
        line(3, ship_mode="Drone", **holdout_dates),
    ]
    assert_same_rows(
        delays.predict_delays(make_lines_df(spark, rows), date(2024, 1, 1)),
        [(2, 30, 2.0), (3, 30, 2.0)],
    )


def test_flags_injected_anomalies_but_not_seasonality_weekends_or_trend(spark):
    rng = random.Random(0)
    spike_date = date(2022, 3, 9)
    outage_date = date(2023, 8, 15)

    def simulate_sales(index, day):
        baseline = (
            (1_000 + index)
            * (2 if day.month == 12 else 1)
            * (0.4 if day.weekday() >= 5 else 1)
        )
        return baseline * rng.uniform(0.9, 1.1) * (2 if day == spike_date else 1)

    days = enumerate(date(2021, 1, 1) + timedelta(days=index) for index in range(1_095))
    rows = [
        line(index, order_date=day, sales=simulate_sales(index, day))
        for index, day in days
        if day != outage_date
    ]
    anomalies_df = anomalies.detect_daily_anomalies(
        make_staged_sales(spark, *rows)
    ).select("dimension", "date_day", "direction")
    injected = [(spike_date, "spike"), (outage_date, "drop")]
    assert_same_rows(
        anomalies_df,
        [
            (dimension, *anomaly)
            for dimension in ("state", "category")
            for anomaly in injected
        ],
    )


def test_normal_orders_in_low_volume_state_are_not_anomalies(spark):
    rng = random.Random(0)
    start_date = date(2021, 1, 1)
    outlier_date = date(2022, 5, 5)
    days = [
        start_date + timedelta(days=offset) for offset in rng.sample(range(1_460), 100)
    ]
    rows = [
        line(index, order_date=day, sales=rng.expovariate(1 / 100))
        for index, day in enumerate(days)
    ]
    anomalies_df = anomalies.detect_daily_anomalies(
        make_staged_sales(
            spark, *rows, line(-1, order_date=outlier_date, sales=10_000.0)
        )
    )
    assert_same_rows(
        anomalies_df.select("dimension", "date_day"),
        [("state", outlier_date), ("category", outlier_date)],
    )
