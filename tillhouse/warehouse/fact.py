"""The sales fact table: staged lines with natural keys replaced by surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import date_key
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import LookupPlan, measure_table_sizes
from tillhouse.sources.loads import BLOCK_COLUMN, compute_block_id
from tillhouse.sources.storage import Warehouse, rebalance_by_partition
from tillhouse.warehouse.dimensions import KEYED_DIMENSIONS

FACT_TABLE = "fact_sales"
FACT_COLUMNS = (
    "row_id",
    "order_id",
    "customer_key",
    "product_key",
    "location_key",
    "ship_mode_key",
    "order_date_key",
    "ship_date_key",
    "sales",
)
# The fact table is partitioned by order month, encoded as a yyyyMM integer.
FACT_MONTH_COLUMN = "order_month_key"
# Within a month, row id ranges are distributed across blocks. Each range is large enough to fill a file.
FACT_PARTITION_COLUMNS = (FACT_MONTH_COLUMN, BLOCK_COLUMN)
IDS_PER_RANGE = 1 << 24
BLOCKS_PER_MONTH = 64

# Lines with a null in any of these columns are excluded from the fact table.
REQUIRED_FACT_COLUMNS = (
    "customer_id",
    "product_id",
    "ship_mode",
    "order_date",
    "ship_date",
)
# Fact rows with a null in any of these columns have no location. The postal code is optional.
REQUIRED_LOCATION_COLUMNS = ("city", "state", "region", "country")
# Staging columns needed to build the fact table.
FACT_SOURCE_COLUMNS = (
    "row_id",
    "order_id",
    *REQUIRED_FACT_COLUMNS,
    *REQUIRED_LOCATION_COLUMNS,
    "postal_code",
    "sales",
)


def has_required_fact_fields() -> Column:
    return all_not_null(*REQUIRED_FACT_COLUMNS)


def has_required_location_fields() -> Column:
    return all_not_null(*REQUIRED_LOCATION_COLUMNS)


def build_fact(staged: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Look up surrogate keys for materialized staged lines in materialized dimensions, keyed by table name.

    The date dimension needs no join: it covers every staged date and its key is derived from the date.
    """
    lines = staged.filter(has_required_fact_fields()).select(*FACT_SOURCE_COLUMNS)
    key_lookups = {
        d.table: dimensions[d.table].select(d.key, *d.identity)
        for d in KEYED_DIMENSIONS
    }
    sizes = measure_table_sizes(key_lookups)
    planning_jobs = {
        d.table: partial(LookupPlan.for_size, staged, d.identity, sizes[d.table])
        for d in KEYED_DIMENSIONS
    }
    plans = run_concurrently(staged.sparkSession, planning_jobs)

    fact = lines
    # Lookups replace strings with integers. Run broadcast joins first, then the widest join keys, to minimize shuffle size.
    for table, plan in sorted(
        plans.items(), key=lambda item: (not item[1].broadcasts, -len(item[1].keys))
    ):
        fact = plan.join(
            fact, key_lookups[table], "left", null_safe=["postal_code"]
        ).drop(*plan.keys)
    date_key_exprs = {
        "order_date_key": date_key("order_date"),
        "ship_date_key": date_key("ship_date"),
    }
    return fact.withColumns(date_key_exprs).select(*FACT_COLUMNS)


def with_partition_columns(fact: DataFrame) -> DataFrame:
    month_key = floor(col("order_date_key") / 100).cast("int")
    return fact.withColumns(
        {
            FACT_MONTH_COLUMN: month_key,
            BLOCK_COLUMN: compute_block_id("row_id", IDS_PER_RANGE, BLOCKS_PER_MONTH),
        }
    )


def write_fact(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the fact table partitioned by order month and block, so reports prune months and loads skip unaffected blocks."""
    return warehouse.replace(
        FACT_TABLE,
        rebalance_by_partition(with_partition_columns(fact), FACT_PARTITION_COLUMNS),
        FACT_PARTITION_COLUMNS,
    )
