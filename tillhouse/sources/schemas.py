"""Explicit schemas for the raw input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# One order line, in the column order of the sales export.
ORDER_LINE = _schema(
    row_id=LongType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    segment=StringType(),
    country=StringType(),
    city=StringType(),
    state=StringType(),
    postal_code=StringType(),
    region=StringType(),
    product_id=StringType(),
    category=StringType(),
    sub_category=StringType(),
    product_name=StringType(),
    sales=DoubleType(),
)
LINE_COLUMNS = tuple(ORDER_LINE.names)

# One delivery of a CDC event: an order line's full new state, or its deletion.
ORDER_CHANGE = StructType(
    _schema(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        is_deleted=BooleanType(),
    ).fields
    + ORDER_LINE.fields
)

# One text line of an archived CSV file.
EXPORT_LINE = _schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

# One saved dashboard filter.
REPORT_FILTER = _schema(
    filter_id=LongType(),
    filter_name=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    regions=ArrayType(StringType()),
    categories=ArrayType(StringType()),
)
