"""Gap detection for ID sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    inline,
    isnotnull,
    shiftleft,
    shiftrightunsigned,
)

from tillhouse.functions.columns import set_bit_positions, single_bit_mask
from tillhouse.operators.ordering import with_running_aggregates


def find_id_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return the gaps between values of a bigint column as `first_missing` to `last_missing` ranges.

    IDs are packed into 64-bit bitmaps before the shuffle, and only the contiguous ranges within
    each bitmap are sorted. Duplicates and nulls do not affect the result.
    """
    bit_offset = col(key).bitwiseAND(63)
    bitmap = col("present")
    buckets = df.filter(isnotnull(key)).groupBy((col(key) - bit_offset).alias("base"))
    starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    ends = bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    id_ranges = (
        buckets.agg(bit_or(single_bit_mask(bit_offset)).alias("present"))
        .select(
            "base",
            inline(
                arrays_zip(set_bit_positions(starts), set_bit_positions(ends))
            ).alias("start", "end"),
        )
        .selectExpr("base + start as first", "base + end as last")
    )
    lagged = with_running_aggregates(
        id_ranges, [], [col("first")], previous={"before": "last"}
    )
    return lagged.filter("first > before + 1").selectExpr(
        "before + 1 as first_missing", "first - 1 as last_missing"
    )
