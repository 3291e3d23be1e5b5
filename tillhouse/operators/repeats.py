"""Duplicate detection for mostly unique IDs, without shuffling one row per ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, posexplode, when

# Number of consecutive IDs counted together in one row. Must be a power of two.
RUN_LENGTH = 16


def find_duplicate_ids(
    df: DataFrame, key: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the exact set of integer IDs that occur more than once within a group, ignoring nulls.

    Grouping by the ID itself would gain almost nothing from map-side aggregation. Sources assign
    IDs sequentially, so grouping by runs of IDs shrinks both the hash table and the shuffle.
    """
    offset = col(key).bitwiseAND(RUN_LENGTH - 1)
    counts = array(
        *[count(when(col("_place") == index, 1)) for index in range(RUN_LENGTH)]
    )
    return (
        df.select(*groups, (col(key) - offset).alias("_first"), offset.alias("_place"))
        .groupBy(*groups, "_first")
        .agg(counts.alias("_counts"))
        .select(*groups, "_first", posexplode("_counts").alias("_place", "_copies"))
        .filter("_copies > 1")
        .select(*groups, (col("_first") + col("_place")).alias(key))
    )
