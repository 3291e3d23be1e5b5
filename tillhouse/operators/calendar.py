"""Gap filling for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence, struct

from tillhouse.operators.joins import join_on


def fill_gaps(
    totals: DataFrame,
    groups: Sequence[str],
    period_col: str,
    step: str = "1 day",
    span: DataFrame | None = None,
) -> DataFrame:
    """Add a row with null measures for each period missing from a group.

    `totals` must be materialized and have one row per group and period. Periods range from the
    earliest to the latest in `span`, which defaults to `totals`. Group size is bounded by the
    calendar, regardless of the number of source lines, so a regular window per group is safe.
    """
    bounds = struct(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
    span = (totals if span is None else span).agg(bounds.alias("_span"))
    group_spans = (
        totals.select(*groups).distinct().withColumn("_span", span.scalar())
        if groups
        else span
    )
    periods = sequence("_span.first", "_span.last", expr(f"interval {step}"))
    date_spine = group_spans.select(*groups, explode(periods).alias(period_col))
    return join_on(date_spine, totals, [*groups, period_col], "left", null_safe=groups)
