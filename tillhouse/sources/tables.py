"""Readers for the raw Parquet tables in a data directory. Each table may be a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import schemas

BATCH_BYTES_CONF = "spark.tillhouse.bytesPerBatch"
DEFAULT_BATCH_BYTES = 8 << 30


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales export: one row per exported line, including duplicate row ids and invalid values."""
    return spark.read.schema(schemas.ORDER_LINE).parquet(
        f"{data_dir}/order_lines.parquet"
    )


def read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of changes since the export. A change may be delivered more than once."""
    return spark.read.schema(schemas.ORDER_CHANGE).parquet(
        f"{data_dir}/order_changes.parquet"
    )


def stream_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed, starting with existing files and picking up new ones as they arrive."""
    reader = spark.readStream.schema(schemas.ORDER_CHANGE).options(
        **get_file_stream_options(spark)
    )
    # The file stream source accepts a single file only when its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{order_changes.parquet}}")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line of text."""
    return spark.read.schema(schemas.EXPORT_LINE).parquet(
        f"{data_dir}/export_lines.parquet"
    )


def read_report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filters saved by dashboard users."""
    return spark.read.schema(schemas.REPORT_FILTER).parquet(
        f"{data_dir}/report_filters.parquet"
    )


def get_file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap micro-batch size and prevent old files from being skipped."""
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_CONF, str(DEFAULT_BATCH_BYTES)
        ),
        "maxFileAge": "36500d",
    }
