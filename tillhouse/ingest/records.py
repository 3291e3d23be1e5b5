"""Strict parsing and validation of CSV export records.

Spark's CSV parser tolerates stray quotes and padded numbers, and its reader skips blank lines. To
account for every input line, lines are read as text and validated against a strict grammar
before parsing. A malformed line cannot affect the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from tillhouse.functions.columns import named
from tillhouse.sources.schemas import LINE_COLUMNS

ACCEPTED = "accepted"
HEADER = "header"

# Every field is read as a string and cast afterwards, so postal codes keep their leading zeros.
FIELD_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
# By default, the parser treats a NUL character in a quoted field as an escape and drops it.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# A field is either quoted, with inner quotes doubled, or contains no quotes. The possessive quantifiers
# keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_COLUMNS) - 1}}}"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_raw_fields(text: Column) -> Column:
    """Split a line into any number of fields, keeping their quotes; return null if any is malformed."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(matches(text, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), fields)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a well-formed field; return null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_fields(text: Column) -> Column:
    """Parse a line into a struct of unquoted fields. Empty fields and malformed lines become null."""
    return when(
        matches(text, _RECORD_PATTERN), from_csv(text, FIELD_SCHEMA, _CSV_OPTIONS)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; return null for other formats and invalid dates."""
    return when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a dd/MM/yyyy date; return null for other formats and invalid dates."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        matches(text, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"), iso_text.try_cast("date")
    )


def parse_lines(
    lines: DataFrame, is_header: Column, fields: Column | None = None
) -> DataFrame:
    """Parse `line_text` into 18 typed columns, null where the cast fails, and add its `outcome`.

    The outcome is the first match among header, blank, malformed, bad_row_id, bad_date, bad_sales
    and accepted. `fields` is a struct of the values as strings and defaults to `parse_fields(line_text)`.
    """
    raw_columns = {name: col(f"_text.{name}") for name in LINE_COLUMNS}
    typed_columns = raw_columns | {
        "row_id": when(
            matches(raw_columns["row_id"], "[0-9]{1,18}"),
            raw_columns["row_id"].try_cast("bigint"),
        ),
        "sales": when(
            matches(raw_columns["sales"], r"-?[0-9]++(\.[0-9]++)?"),
            raw_columns["sales"].try_cast("double"),
        ),
    }
    for name in ("order_date", "ship_date"):
        typed_columns[name] = coalesce(
            parse_iso_date(raw_columns[name]), parse_day_first_date(raw_columns[name])
        )

    def has_cast_error(name: str) -> Column:
        return raw_columns[name].isNotNull() & isnull(name)

    outcome = (
        when(is_header, HEADER)
        .when(col("line_text") == "", "blank")
        .when(isnull("_text"), "malformed")
        .when(isnull("row_id"), "bad_row_id")
        .when(has_cast_error("order_date") | has_cast_error("ship_date"), "bad_date")
        .when(has_cast_error("sales"), "bad_sales")
        .otherwise(ACCEPTED)
    )
    with_fields = lines.withColumn(
        "_text", parse_fields(col("line_text")) if fields is None else fields
    )
    return (
        with_fields.select("*", *named(typed_columns))
        .withColumn("outcome", outcome)
        .drop("_text")
    )
