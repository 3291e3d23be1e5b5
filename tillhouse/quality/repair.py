"""Repair invalid locations so that the affected order lines are included in the regional marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, lpad, when

from tillhouse.functions.columns import ascending
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import first_per_key
from tillhouse.quality.rules import ACCEPTED
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.fact import has_required_location_fields

LOCATION_COLUMNS = ("country", "region", "state", "city")


def repair_locations(staged_df: DataFrame) -> DataFrame:
    """Return lines with missing location fields or an invalid region, imputing the location by postal code.

    The imputed location is the most frequent one among valid lines with the same postal code. Postal
    codes that lost their leading zeros are padded first. Lines with no match keep their original location.
    """
    postal_code = col("postal_code")
    padded_code = when(
        postal_code.rlike(r"\A[0-9]{1,4}\z"), lpad(postal_code, 5, "0")
    ).otherwise(postal_code)
    is_valid = has_required_location_fields() & col("region").isin(*ACCEPTED["region"])
    # Valid lines are only needed for frequency counts, so null out their row_id to aggregate them.
    location_counts = materialize(
        staged_df.groupBy(
            when(~is_valid, col("row_id")).alias("row_id"),
            padded_code.alias("postal_code"),
            *LOCATION_COLUMNS,
        ).agg(count("*").alias("votes"))
    )

    top_locations = first_per_key(
        location_counts.filter(is_valid),
        ["postal_code"],
        [desc("votes"), *ascending(*LOCATION_COLUMNS)],
    )
    lookup_df = materialize(
        top_locations.select(
            "postal_code",
            *[col(name).alias(f"usual_{name}") for name in LOCATION_COLUMNS],
        )
    )
    return lookup_join(
        location_counts.filter(~is_valid), lookup_df, "postal_code", "left"
    ).select(
        "row_id",
        "postal_code",
        *[coalesce(f"usual_{name}", name).alias(name) for name in LOCATION_COLUMNS],
        isnotnull("usual_city").alias("repaired"),
    )
