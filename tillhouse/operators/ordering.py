"""Row numbers, running totals, medians and ntiles without a global window.

A window processes each group in a single task: the whole table if unpartitioned, or a large share
of it if a group is skewed. These operators range-partition the rows instead. Each partition is
processed independently, and one or two summary rows per partition carry counts and sums forward.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import earlier, named, explode_records, so_far
from tillhouse.sources.scratch import materialize


def top_n(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Spark applies the limit in each task before the shuffle, so skewed groups are truncated map-side.
    """
    if not groups:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    top_rows = df.withColumn(output_col, row_number).filter(col(output_col) <= n)
    return top_rows.withColumn(output_col, col(output_col).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_n(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by `order_by` and starting at `after + 1`.

    The result is a simple scan of materialized rows, so it is safe to read repeatedly.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    # Collects one row per range, so at most one per shuffle partition.
    range_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][0] + 1 if range_stats else 0)
    next_number = after + 1
    for partition_id, first_row_id, row_count in range_stats:
        offsets[partition_id] = next_number - first_row_id
        next_number += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.select((col("_slot") + offset).alias(output_col), *df.columns)


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column],
    *,
    position: str = "position",
    sums: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window aggregates ordered by `order_by`, scaling to groups of any size.

    `position` names the 1-based row number column. The other keyword arguments map output columns
    to source columns: `sums` for running sums including the current row (null until the first
    non-null value), `totals` for group totals, and `previous` for the previous row's value.
    """
    sums = sums or {}
    totals = totals or {}
    previous = previous or {}
    sorted_df = _range_partition_and_sort(df, [*map(col, groups), *order_by])
    joined = sorted_df.join(
        broadcast(_compute_range_carryover(sorted_df, groups, sums, totals, previous)),
        (col("_range") == col("_into"))
        & col("_slot").between(col("_first"), col("_last")),
        "left",
    )

    segment_window = Window.partitionBy("_range", *groups)
    ordered_window = segment_window.orderBy("_slot")
    row_num = F.row_number().over(ordered_window)
    new_cols = {position: row_num + zeroifnull("_rows_before")}
    for name, source in sums.items():
        local_sum = F.sum(source).over(so_far(ordered_window))
        carried_sum = col(f"_carried_{name}")
        new_cols[name] = coalesce(local_sum + carried_sum, local_sum, carried_sum)
    for name, source in totals.items():
        new_cols[name] = coalesce(
            col(f"_carried_{name}"), F.sum(source).over(segment_window)
        )
    for name, source in previous.items():
        new_cols[name] = when(row_num == 1, col(f"_carried_{name}")).otherwise(
            lag(source).over(ordered_window)
        )
    return joined.select(*df.columns, *named(new_cols))


def exact_medians(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` and row `count` per group. `value_col` must not contain nulls."""
    histogram = df.groupBy(*groups, value_col).agg(count("*").alias("_copies"))
    cumulative = with_running_aggregates(
        histogram,
        groups,
        [col(value_col)],
        sums={"_through": "_copies"},
        totals={"count": "_copies"},
    )
    running_count = col("_through")
    group_size = col("count")
    is_middle_value = (2 * running_count >= group_size) & (
        2 * (running_count - col("_copies")) <= group_size
    )
    return (
        cumulative.filter(is_middle_value)
        .groupBy(*groups, "count")
        .agg(avg(value_col).alias("median"))
    )


def ntile_columns(
    df: DataFrame, key: str, measures: Mapping[str, Column], num_tiles: int
) -> dict[str, Column]:
    """Build an `ntile` expression for each measure, with the lowest values in tile 1 and nulls last.

    `df` should be materialized. `key` is the tiebreaker and must be unique and non-null. A single
    sort finds the tile boundaries for all measures. Only those rows are collected, and the rest
    are compared against them without a shuffle.
    """
    row_count = df.count()
    values = [
        coalesce(measure.cast("double"), lit(float("inf")))
        for measure in measures.values()
    ]
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_ends = {
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    } - {0}

    unpivoted = explode_records(
        {"_measure": lit(index), "_value": value} for index, value in enumerate(values)
    )
    numbered = number_rows(
        df.select(key, unpivoted), [*map(col, ("_measure", "_value", key))], "_number"
    )
    boundary_positions = [
        index * row_count + end for index in range(len(values)) for end in tile_ends
    ]

    tile_exprs = [lit(1).cast("bigint")] * len(values)
    for _, last_key, index, last_value in numbered.filter(
        col("_number").isin(boundary_positions)
    ).collect():
        is_past_boundary = (values[index] > last_value) | (
            (values[index] == last_value) & (col(key) > last_key)
        )
        tile_exprs[index] = tile_exprs[index] + is_past_boundary.cast("bigint")
    return dict(zip(measures, tile_exprs))


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort the rows and add a partition ID (`_range`) and a sequential ID within the partition (`_slot`).

    Range boundaries are sampled and vary between evaluations, so the result is materialized.
    """
    id_cols = {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def _compute_range_carryover(
    sorted_df: DataFrame,
    groups: Sequence[str],
    sums: Mapping[str, str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute carryover counts, sums and lag values for each segment of a group that spans partitions.

    Only a partition's first and last groups can cross its boundaries, so it yields at most two rows.
    """
    segments = sorted_df.groupBy("_range", *groups).agg(
        F.min("_slot").alias("_first"),
        F.max("_slot").alias("_last"),
        count("*").alias("_rows"),
        *[F.sum(source).alias(name) for name, source in {**sums, **totals}.items()],
        *[max_by(source, "_slot").alias(name) for name, source in previous.items()],
    )
    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy("_range")
    return segments.select(
        col("_range").alias("_into"),
        "_first",
        "_last",
        count("*").over(group_window).alias("_pieces"),
        F.sum("_rows").over(earlier(ordered_window)).alias("_rows_before"),
        *[
            F.sum(name).over(earlier(ordered_window)).alias(f"_carried_{name}")
            for name in sums
        ],
        *[F.sum(name).over(group_window).alias(f"_carried_{name}") for name in totals],
        *[
            lag(name).over(ordered_window).alias(f"_carried_{name}")
            for name in previous
        ],
    ).filter("_pieces > 1")
