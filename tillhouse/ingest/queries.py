"""Data quality reports on the archived CSV files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest import inspection
from tillhouse.sources.tables import read_export_lines


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's header, blank, rejected (by reason) and accepted lines."""
    return inspection.audit_lines(read_export_lines(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and date format of each column in each file."""
    return inspection.infer_types(read_export_lines(spark, data_dir))


def csv_missing_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row id ranges with no valid record, to re-request from the sender."""
    return inspection.find_missing_id_ranges(read_export_lines(spark, data_dir))
