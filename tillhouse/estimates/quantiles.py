"""Approximate quantiles from mergeable summaries, avoiding the full sort that exact quantiles require."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from tillhouse.functions.columns import named, explode_records
from tillhouse.functions.money import total
from tillhouse.warehouse import rfm
from tillhouse.warehouse.sales import Sales

# The relative rank error of `percentile_approx` is at most 1 / ACCURACY.
ACCURACY = 2_000


def estimate_order_value_quantiles(
    sales: Sales, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles and the exact order count per region."""
    probabilities = [percentile / 100 for percentile in percentiles]
    region_quantiles_df = (
        sales.located_lines("region", "order_id", "sales")
        .dropna()
        .groupBy("region", "order_id")
        .agg(total().alias("value"))
        .groupBy("region")
        .agg(
            count("*").alias("orders"),
            percentile_approx("value", probabilities, ACCURACY).alias("values"),
        )
    )
    percentile_records = explode_records(
        {
            "percentile": lit(percentile),
            "orders": col("orders"),
            "order_value": col("values")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return region_quantiles_df.select("region", percentile_records)


def estimate_rfm_scores(sales: Sales) -> DataFrame:
    """Compute RFM scores from approximate quartile boundaries. Unlike `ntile`, ties always get the same score."""
    lines_df = sales.lines("customer_id", "order_id", "order_date", "sales")
    customers_df = rfm.with_recency(rfm.customer_measures(lines_df))
    ranking_exprs = {
        score_col: coalesce(expr.cast("double"), lit(float("inf")))
        for score_col, expr in rfm.build_ranking_exprs().items()
    }
    probabilities = [tile / rfm.SCORE_TILES for tile in range(1, rfm.SCORE_TILES)]
    boundaries_row = customers_df.agg(
        *[
            percentile_approx(expr, probabilities, ACCURACY)
            for expr in ranking_exprs.values()
        ]
    ).first()

    scores = {
        score_col: sum(
            ((expr > boundary).cast("bigint") for boundary in boundaries or ()),
            lit(1).cast("bigint"),
        )
        for (score_col, expr), boundaries in zip(ranking_exprs.items(), boundaries_row)
    }
    return customers_df.select(
        "customer_id", "recency_days", "frequency", "monetary", *named(scores)
    )
