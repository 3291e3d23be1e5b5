"""Approximate detection of heavy hitters, the most frequent values in a column."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Pre-merge the per-partition sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 128


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find all values in at least `min_share` of a string column's non-null rows, and none below half that share.

    Runs in one pass with a fixed-size frequent-items sketch, so raw values are never shuffled.
    The count error is at most 3.5 / `max_items_tracked` of the rows, which is less than the
    `min_share` / 4 margin between the threshold and either guaranteed bound.
    """
    threshold = 0.75 * min_share
    max_items_tracked = lit(ceil(16 / min_share))
    top_k = lit(ceil(2 / min_share))
    sketches_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", spark_partition_id() % MERGE_GROUPS)
        .agg(
            call_function("approx_top_k_accumulate", "value", max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n").alias("n"),
        )
    )
    return (
        sketches_df.select(
            "column_name",
            "n",
            inline(call_function("approx_top_k_estimate", "sketch", top_k)),
        )
        .filter(col("count") >= threshold * col("n"))
        .selectExpr(
            "column_name", "item as value", "count as approx_lines", "n as total_lines"
        )
    )
