"""Header-based CSV ingestion: columns are resolved by name, so senders may reorder and add columns."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from tillhouse.functions.columns import names_where
from tillhouse.ingest.deliveries import (
    ACCEPTED_TABLE,
    REJECTED_TABLE,
    read_csv_lines,
    get_rejected_records,
    split_headers,
    clear_accepted_text,
)
from tillhouse.ingest.records import (
    ACCEPTED,
    parse_lines,
    split_raw_fields,
    unquote_field,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.storage import Warehouse

REJECTED_FILES_TABLE = "refused_files"


def ingest_by_header(
    source: str, warehouse: Warehouse, line_break: str | None = None
) -> DataFrame:
    """Write a directory's accepted records, with their `file_name`, to the warehouse and return them.

    Columns are matched by name, ignoring case and surrounding spaces; for duplicate names the first is used.
    A record must have as many fields as its header. A file whose header is malformed or is missing a
    column is logged in the rejected files table, and its records go to the rejected records table.
    """
    with scratch_scope(warehouse.spark):
        headers, records = split_headers(
            read_csv_lines(warehouse.spark, source, line_break)
        )
        layouts = materialize(_parse_header_layouts(headers))
        parsed = materialize(_parse_records(lookup_join(records, layouts, "file_name")))
        tables = {
            ACCEPTED_TABLE: parsed.filter(col("outcome") == ACCEPTED).select(
                "file_name", *LINE_COLUMNS
            ),
            REJECTED_TABLE: get_rejected_records(parsed),
            REJECTED_FILES_TABLE: layouts.filter(_has_missing_columns()).select(
                "file_name", "missing_columns", "is_malformed"
            ),
        }
        writes = {
            table: partial(warehouse.replace, table, df) for table, df in tables.items()
        }
        return run_concurrently(warehouse.spark, writes)[ACCEPTED_TABLE]


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's field count (`width`) and 1-based column positions (`places`, 0 if missing)."""
    fields = split_raw_fields(regexp_replace("line_text", "^\ufeff", ""))
    names = transform(
        fields,
        lambda field: translate(
            trim(unquote_field(field)), ascii_uppercase, ascii_lowercase
        ),
    )
    positions = transform(
        lit(list(LINE_COLUMNS)),
        lambda name: coalesce(array_position("names", name), lit(0)),
    )
    missing_checks = {
        name: col("places")[index] == 0 for index, name in enumerate(LINE_COLUMNS)
    }
    with_positions = headers.withColumn("names", names).withColumn(
        "places", positions.cast("array<int>")
    )
    return with_positions.select(
        "file_name",
        size("names").alias("width"),
        "places",
        names_where(missing_checks).alias("missing_columns"),
        isnull("names").alias("is_malformed"),
    )


def _parse_records(records: DataFrame) -> DataFrame:
    values = [
        unquote_field(get("raw", col("places")[index] - 1)).alias(name)
        for index, name in enumerate(LINE_COLUMNS)
    ]
    fields = when(size("raw") == col("width"), struct(*values))
    parsed = parse_lines(
        records.withColumn("raw", split_raw_fields(col("line_text"))),
        lit(False),
        fields,
    )
    validated = parsed.withColumn(
        "outcome",
        when(_has_missing_columns(), "refused_file").otherwise(col("outcome")),
    )
    return clear_accepted_text(validated).select(
        "file_name", "outcome", "line_text", *LINE_COLUMNS
    )


def _has_missing_columns() -> Column:
    return size("missing_columns") > 0
