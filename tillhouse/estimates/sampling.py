"""Stratified sampling at the order level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.staging import Staging

ORDERS_TABLE = "sampled_orders"
LINES_TABLE = "sampled_order_lines"

SAMPLE_RATE = 0.05
MIN_ORDERS_PER_REGION = 200


def sample_orders(
    staged: DataFrame,
    rate: float = SAMPLE_RATE,
    min_per_region: int = MIN_ORDERS_PER_REGION,
    seed: int = 0,
) -> DataFrame:
    """Sample orders at `rate`, oversampling regions expected to yield fewer than `min_per_region`.

    Each order's `weight` is the inverse of its inclusion probability. Selection uses a hash of the
    order ID, so reruns and task retries produce the same sample.
    """
    orders = materialize(
        staged.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max("region").alias("region"),
            count("*").alias("lines"),
            total().alias("order_value"),
        )
    )
    probability = least(lit(1.0), greatest(lit(rate), min_per_region / count("*")))
    strata = materialize(orders.groupBy("region").agg(probability.alias("chance")))
    sampled = lookup_join(orders, strata, "region", null_safe=["region"]).filter(
        _sampling_hash(seed) < col("chance")
    )
    return sampled.withColumn("weight", 1 / col("chance")).drop("chance")


def write_sample(
    staging: Staging,
    warehouse: Warehouse,
    rate: float = SAMPLE_RATE,
    min_per_region: int = MIN_ORDERS_PER_REGION,
    seed: int = 0,
) -> DataFrame:
    """Write the orders selected by `sample_orders` and all their lines, and return the orders."""
    with scratch_scope(warehouse.spark):
        staged = staging.for_rereading().filter(isnotnull("order_id"))
        orders = warehouse.replace(
            ORDERS_TABLE, sample_orders(staged, rate, min_per_region, seed)
        )
        # Only the few oversampled orders need a lookup. Other lines are selected by their order ID hash.
        oversampled = orders.filter(col("weight") < 1 / rate).select(
            "order_id", "weight"
        )
        weight = coalesce("weight", when(_sampling_hash(seed) < rate, 1 / rate))
        lines = lookup_join(staged, oversampled, "order_id", "left").withColumn(
            "weight", weight
        )
        warehouse.replace(LINES_TABLE, lines.filter(isnotnull("weight")))
    return orders


def _sampling_hash(seed: int) -> Column:
    """Hash `order_id` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11) / float(1 << 53)
