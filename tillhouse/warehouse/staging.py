"""Stage order lines by deduplicating on row ID and trimming names."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, trim

from tillhouse.functions.columns import ascending, union_all
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.operators.repeats import find_duplicate_ids
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import read_order_lines
from tillhouse.warehouse.verdict import require_passed_build, require_source

STAGING_TABLE = "stg_order_lines"
TRIMMED_COLUMNS = ("customer_name", "product_name")

# When set to a warehouse path, jobs read its staging table instead of restaging the export.
STAGED_FROM_CONF = "spark.tillhouse.stagedFrom"


@dataclass(frozen=True)
class Staging:
    """Staged order lines, split into scan-only rows and rows that require a shuffle.

    Either part may be None. `source` is the source data directory, if any.
    """

    scanned: DataFrame | None = None
    shuffled: DataFrame | None = None
    source: str | None = None

    @classmethod
    def of(cls, raw_df: DataFrame, through: str = LINE_COLUMNS[-1]) -> Staging:
        """Deduplicate a stored export and trim its name columns.

        Duplicate IDs are rare and are found by scanning only `row_id`. If they can be broadcast,
        directly or packed, only their rows are shuffled; the remaining rows still benefit from
        predicate pushdown and column pruning. Otherwise, all rows are shuffled once.

        `through` is the last column to read. Later columns only break ties during deduplication,
        so omitting them does not change the result for the selected columns.
        """
        lines_df = raw_df.select(*_columns_through(through))
        duplicate_ids_df = materialize(find_duplicate_ids(lines_df, "row_id"))
        if fits_broadcast(duplicate_ids_df):
            flagged_df = lines_df.join(
                broadcast(duplicate_ids_df.toDF("_repeated")),
                col("row_id") == col("_repeated"),
                "left",
            )
            is_duplicate = col("row_id").eqNullSafe(col("_repeated"))
        elif packed_ids := PackedIds.of(duplicate_ids_df):
            flagged_df, is_duplicate = packed_ids.mark(lines_df, "_repeated"), col(
                "_repeated"
            ) | isnull("row_id")
        else:
            return cls(shuffled=trim_names(deduplicate_by_row_id(lines_df)))

        unique_df, duplicates_df = (
            flagged_df.filter(condition).drop("_repeated")
            for condition in (~is_duplicate, is_duplicate)
        )
        return cls(
            trim_names(unique_df), trim_names(deduplicate_by_row_id(duplicates_df))
        )

    def lines(self) -> DataFrame:
        return union_all(df for df in (self.scanned, self.shuffled) if df is not None)

    def for_rereading(self, *columns: str) -> DataFrame:
        """Return the staged lines for repeated reads, selecting all columns by default.

        Only the shuffled rows are materialized.
        """
        columns = columns or ("*",)
        scanned_df = None if self.scanned is None else self.scanned.select(*columns)
        shuffled_df = (
            None
            if self.shuffled is None
            else materialize(self.shuffled.select(*columns))
        )
        return Staging(scanned_df, shuffled_df).lines()


def deduplicate_by_row_id(lines_df: DataFrame) -> DataFrame:
    """Keep the first row per `row_id`, sorting ascending by the other columns from left to right.

    The export does not indicate which duplicate is newer. This ordering is deterministic regardless
    of input order or partitioning, and sorts nulls last to prefer non-null values.
    """
    return first_per_key(
        lines_df, ["row_id"], ascending(*lines_df.drop("row_id").columns)
    )


def trim_names(lines_df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from name columns, preserving tabs and non-breaking spaces."""
    columns_to_trim = [name for name in TRIMMED_COLUMNS if name in lines_df.columns]
    return lines_df.withColumns({name: trim(name) for name in columns_to_trim})


def stage_order_lines(raw_df: DataFrame) -> DataFrame:
    """Stage a stored export and return its order lines as a single DataFrame."""
    return Staging.of(raw_df).lines()


def stage_export(
    spark: SparkSession, data_dir: str, through: str = LINE_COLUMNS[-1]
) -> Staging:
    """Stage the export in `data_dir` from scratch, as required by jobs that write a staging table."""
    return replace(
        Staging.of(read_order_lines(spark, data_dir), through), source=data_dir
    )


def read_staging(
    spark: SparkSession, data_dir: str, through: str = LINE_COLUMNS[-1]
) -> Staging:
    """Read the existing staging table if `spark.tillhouse.stagedFrom` is set; otherwise stage the export.

    The configured warehouse must have been built from `data_dir` and have passed all its checks.
    """
    warehouse_path = spark.conf.get(STAGED_FROM_CONF, None)
    if not warehouse_path:
        return stage_export(spark, data_dir, through)
    warehouse = Warehouse(spark, warehouse_path)
    require_passed_build(warehouse)
    require_source(warehouse, data_dir)
    return Staging(warehouse.read(STAGING_TABLE).select(*_columns_through(through)))


def read_staged_lines(
    spark: SparkSession, data_dir: str, through: str = LINE_COLUMNS[-1]
) -> DataFrame:
    """Return the result of `read_staging` as a DataFrame, for jobs that read it only once."""
    return read_staging(spark, data_dir, through).lines()


def _columns_through(last_column: str) -> tuple[str, ...]:
    return LINE_COLUMNS[: LINE_COLUMNS.index(last_column) + 1]
