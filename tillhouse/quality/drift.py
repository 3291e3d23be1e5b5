"""Detect drift in a column's value distribution, such as when a source renames or drops a value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, struct

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import ratio
from tillhouse.operators.calendar import fill_gaps
from tillhouse.sources.scratch import materialize


def compute_distribution_drift(
    staged_df: DataFrame, columns: Sequence[str], baseline_months: int = 12
) -> DataFrame:
    """Compare each string column's distribution per order month with a baseline of the preceding months.

    `drift` is the total variation distance: the share of lines that must change value to match the
    baseline. Null counts as a value. Use low-cardinality columns, as each value gets one row per month.
    """
    series_keys = ["column_name", "value"]
    counts_df = (
        staged_df.filter(isnotnull("order_date"))
        .withColumn("month", month_start("order_date"))
        .unpivot("month", list(columns), *series_keys)
        .groupBy(*series_keys, "month")
        .agg(count("*").alias("lines"))
    )
    baseline_window = (
        Window.partitionBy(*series_keys)
        .orderBy("month")
        .rowsBetween(-baseline_months, -1)
    )
    month_window = Window.partitionBy("column_name", "month")
    share, baseline_share = (
        ratio(name, F.sum(name).over(month_window)) for name in ("lines", "usual_lines")
    )
    return (
        fill_gaps(materialize(counts_df), series_keys, "month", step="1 month")
        .fillna({"lines": 0})
        .withColumn("usual_lines", F.sum("lines").over(baseline_window))
        .withColumn("gain", share - baseline_share)
        .filter(isnotnull("gain"))
        .groupBy("column_name", "month")
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum(F.abs("gain")) / 2).alias("drift"),
            F.max(struct("gain", "value"))["value"].alias("most_gained_value"),
            F.max("gain").alias("gained_share"),
        )
    )
