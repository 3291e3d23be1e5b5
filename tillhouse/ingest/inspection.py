"""Data profiling for archived CSV files, given as rows of `file_name`, `line_no` and `line_text`.

The reports only compute counts, so the lines of a large file never have to fit in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.ingest.records import (
    ACCEPTED,
    parse_day_first_date,
    parse_fields,
    parse_iso_date,
    matches,
    parse_lines,
)
from tillhouse.operators.gaps import find_id_gaps
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize

MIN_TYPE_MATCH_PERCENT = 95


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and parse outcome."""
    return (
        parse_lines(lines, is_header=col("line_no") <= 1)
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )


def find_missing_id_ranges(lines: DataFrame) -> DataFrame:
    """Return the ranges of row ids with no accepted record in any file, and the size of each range."""
    accepted_ids = parse_lines(lines, is_header=col("line_no") <= 1).select(
        when(col("outcome") == ACCEPTED, col("row_id")).alias("row_id")
    )
    gaps = find_id_gaps(materialize(accepted_ids), "row_id")
    return gaps.withColumn("missing", col("last_missing") - col("first_missing") + 1)


def infer_types(
    lines: DataFrame, min_match_percent: int = MIN_TYPE_MATCH_PERCENT
) -> DataFrame:
    """Infer, per file and column, the narrowest type matching at least `min_match_percent` of non-null values.

    A single zero-padded number makes the column a string, since a numeric cast would drop the leading zero.
    """
    value = col("figure")
    type_checks = {
        "bigint": matches(value, "-?[0-9]{1,18}"),
        "double": matches(value, r"-?[0-9]{1,18}(\.[0-9]++)?"),
        "date_iso": parse_iso_date(value).isNotNull(),
        "date_day_first": parse_day_first_date(value).isNotNull(),
    }
    column_stats = (
        lines.filter("line_no > 1")
        # Unlike a filter on the parsed record, this drops malformed lines without parsing twice.
        .select(
            "file_name", inline(array_compact(array(parse_fields(col("line_text")))))
        )
        .unpivot("file_name", list(LINE_COLUMNS), "column_name", "value")
        # Only values starting with a digit or minus sign can match, so prefilter to skip the regex checks.
        .withColumn(
            "figure", when(F.ascii("value").between(ord("-"), ord("9")), col("value"))
        )
        .groupBy("file_name", "column_name")
        .agg(
            count("value").alias("filled"),
            count_if(matches(value, "0[0-9]++")).alias("zero_padded"),
            *[
                count_if(check).alias(type_name)
                for type_name, check in type_checks.items()
            ],
        )
    )

    non_null_count = col("filled")
    string_result = struct(
        lit("string").alias("inferred_type"), lit(0).cast("bigint").alias("misfits")
    )
    inference = when((non_null_count == 0) | (col("zero_padded") > 0), string_result)
    for type_name in type_checks:
        type_result = struct(
            lit(type_name).alias("inferred_type"),
            (non_null_count - col(type_name)).alias("misfits"),
        )
        inference = inference.when(
            100 * col(type_name) >= min_match_percent * non_null_count, type_result
        )
    inferred_types = column_stats.withColumn(
        "verdict", inference.otherwise(string_result)
    )
    return inferred_types.select("file_name", "column_name", "filled", "verdict.*")
