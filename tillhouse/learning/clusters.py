"""K-means customer clustering, as an alternative to rule-based segmentation."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.warehouse import rfm
from tillhouse.warehouse.sales import Sales

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def cluster_customers(
    sales: Sales, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each customer's RFM features and `cluster`, numbered from 0 by descending spend.

    Features are log-transformed and standardised. K-means can converge to a poor local optimum, such as
    a cluster holding one huge account, so the lowest-cost model of `num_runs` initialisations is used.
    """
    lines = sales.lines("customer_id", "order_id", "order_date", "sales")
    customers = rfm.with_recency(rfm.customer_measures(lines))
    customers = customers.withColumn("monetary", greatest("monetary", lit(0.0))).select(
        "customer_id", *RFM_FEATURES
    )

    log_features = [log1p(name) for name in RFM_FEATURES]
    feature_stats = customers.agg(
        *[struct(avg(value), stddev_pop(value)) for value in log_features]
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("cluster", lit(0))

    train_df = customers.select(
        array_to_vector(array(*scaled_features)).alias("features")
    ).persist()
    try:
        fit_tasks = {
            f"start {seed}": partial(
                KMeans(k=num_clusters, seed=seed, maxIter=100, tol=2e-3).fit, train_df
            )
            for seed in range(num_runs)
        }
        best_model = min(
            run_concurrently(train_df.sparkSession, fit_tasks).values(),
            key=lambda model: model.summary.trainingCost,
        )
    finally:
        train_df.unpersist()

    centroids = sorted(best_model.clusterCenters(), key=lambda centroid: -centroid[-1])
    distances = array(
        *[
            sum(
                (value - float(coord)) ** 2
                for value, coord in zip(scaled_features, centroid)
            )
            for centroid in centroids
        ]
    )
    return customers.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
