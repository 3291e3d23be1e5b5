"""OLAP cube with exact distinct counts for every grouping set.

`DataFrame.cube` with two distinct counts expands every line into 48 rows before the shuffle. To avoid
that, each order and customer is first reduced to the set of finest-grain cells it appears in. Entities
with the same cell set contribute identically, so they are pre-aggregated and only the cell sets are
expanded across grouping sets. A set's size is bounded by the number of cube cells, regardless of line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    getbit,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.columns import names_where, union_all
from tillhouse.functions.money import total
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.sales import Sales

CUBE_DIMENSIONS = ("order_year", "region", "category", "segment")


def build_cube(sales: Sales) -> DataFrame:
    """Aggregate lines, sales, distinct orders and distinct customers for every combination of dimensions.

    `grouped_by` lists a row's grouping dimensions, which distinguishes a null value from a rolled-up dimension.
    """
    facts_df = materialize(
        sales.located_lines(
            "order_date", *CUBE_DIMENSIONS[1:], "order_id", "customer_key", "sales"
        )
        .withColumn("order_year", year("order_date").cast("bigint"))
        .select(
            struct(*CUBE_DIMENSIONS).alias("cell"), "order_id", "customer_key", "sales"
        )
    )
    cell_sets_df = union_all(
        [
            facts_df.groupBy(array("cell").alias("cells")).agg(
                count("*").alias("lines"), total().alias("sales")
            ),
            _count_by_cell_set(facts_df, "order_id", "orders"),
            _count_by_cell_set(facts_df, "customer_key", "customers"),
        ]
    )

    is_grouped = {
        dim: getbit("level", lit(index)) == 1
        for index, dim in enumerate(CUBE_DIMENSIONS)
    }
    # `arrays_zip` pads with nulls, so a rolled-up dimension becomes null in every cell.
    null_array = array(lit(None))
    rolled_up = arrays_zip(
        *[
            when(is_grouped[dim], col("cells")[dim]).otherwise(null_array)
            for dim in CUBE_DIMENSIONS
        ]
    )
    cube_df = (
        cell_sets_df.withColumn(
            "level", explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
        )
        .select("*", inline(array_distinct(rolled_up)).alias(*CUBE_DIMENSIONS))
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(
            F.sum("lines").alias("lines"),
            total().alias("total_sales"),
            zeroifnull(F.sum("orders")).alias("total_orders"),
            F.sum("customers").alias("total_customers"),
        )
    )
    return cube_df.select(
        array_join(names_where(is_grouped), ",").alias("grouped_by"), "*"
    ).drop("level")


def _count_by_cell_set(
    facts_df: DataFrame, entity_col: str, count_col: str
) -> DataFrame:
    cells = sort_array(collect_set("cell")).alias("cells")
    entity_cells_df = (
        facts_df.filter(isnotnull(entity_col)).groupBy(entity_col).agg(cells)
    )
    return entity_cells_df.groupBy("cells").agg(count("*").alias(count_col))
