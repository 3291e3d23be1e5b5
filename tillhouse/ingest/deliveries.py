"""Ingestion of delivered CSV files from a folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from tillhouse.ingest.records import ACCEPTED, parse_lines
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import LookupPlan
from tillhouse.sources.files import resolve_hadoop_path
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.sources.tables import get_file_stream_options

ACCEPTED_TABLE = "raw_order_lines"
REJECTED_TABLE = "rejected_records"


def read_csv_lines(
    spark: SparkSession, folder: str, line_break: str | None = None
) -> DataFrame:
    """Read each line of the files under `folder` as `line_text`, with `file_name` relative to `folder`.

    Large files are split across tasks; `opening_of` marks the lines in each file's first split.
    The line separator is LF, CR or CRLF, unless `line_break` specifies one.
    """
    return _with_file_name(
        spark.read.text(folder, lineSep=line_break, recursiveFileLookup=True), folder
    )


def stream_csv_lines(
    spark: SparkSession, folder: str, line_break: str | None = None
) -> DataFrame:
    """Stream lines from files as they land in `folder`, with the same schema as `read_csv_lines`."""
    reader = spark.readStream.options(**get_file_stream_options(spark))
    return _with_file_name(
        reader.text(folder, lineSep=line_break, recursiveFileLookup=True), folder
    )


def split_accepted_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted order lines, and the rejected records with their file name, reason and raw text.

    Lines are parsed once. Only the first line of a file is treated as a header; repeated headers are rejected.
    """
    _, records = split_headers(
        clear_accepted_text(parse_lines(lines, is_header=lit(False)))
    )
    return records.filter(col("outcome") == ACCEPTED).select(
        *LINE_COLUMNS
    ), get_rejected_records(records)


def split_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize `lines` and split each file's first line from the rest. Input must still be in read order."""
    indexed = materialize(lines.withColumn("_place", monotonically_increasing_id()))
    header_positions = (
        indexed.groupBy("opening_of")
        .agg(F.min("_place").alias("_place"))
        .dropna()
        .select("_place")
    )
    plan = LookupPlan.choose(indexed, header_positions, "_place")
    headers, records = (
        plan.join(indexed, header_positions, how).drop("_place", "opening_of")
        for how in ("semi", "anti")
    )
    return headers, records


def clear_accepted_text(parsed: DataFrame) -> DataFrame:
    """Set `line_text` to null for accepted records, where it is unused and would double the storage size."""
    return parsed.withColumn(
        "line_text", when(col("outcome") != ACCEPTED, col("line_text"))
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    rejected = records.filter(col("outcome") != ACCEPTED)
    return rejected.select("file_name", col("outcome").alias("reason"), "line_text")


def ingest_folder(
    source: str, warehouse: Warehouse, line_break: str | None = None
) -> DataFrame:
    """Write a folder's accepted lines and rejected records to the warehouse, and return the accepted lines."""
    spark = warehouse.spark
    with scratch_scope(spark):
        accepted, rejected = split_accepted_rejected(
            read_csv_lines(spark, source, line_break)
        )
        tables = {ACCEPTED_TABLE: accepted, REJECTED_TABLE: rejected}
        writes = {
            table: partial(warehouse.replace, table, df) for table, df in tables.items()
        }
        return run_concurrently(spark, writes)[ACCEPTED_TABLE]


def _with_file_name(df: DataFrame, folder: str) -> DataFrame:
    fs, folder_path = resolve_hadoop_path(df.sparkSession, folder)
    root = fs.makeQualified(folder_path).toUri().getPath().rstrip("/") + "/"
    encoded_path = regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    relative_path = when(path.startswith(root), substr(path, lit(len(root) + 1)))
    return df.select(
        coalesce(relative_path, substring_index(path, "/", -1)).alias("file_name"),
        col("value").alias("line_text"),
        when(col("_metadata.file_block_start") == 0, col("_metadata.file_path")).alias(
            "opening_of"
        ),
    )
