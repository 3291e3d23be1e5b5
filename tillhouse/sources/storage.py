"""Warehouse storage: a directory of named Parquet tables."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    countDistinct,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillhouse.sources.files import read_json, write_json
from tillhouse.sources.scratch import read_parquet, make_temp_path

OUTPUT_DIR_CONF = "spark.tillhouse.outputDir"

# One partition column (partition values are scalars), or several for nested directories (values are tuples).
PartitionBy = str | Sequence[str]


class MissingTableError(LookupError):
    """The table was never written, or its last write did not finish."""


@dataclass(frozen=True)
class Warehouse:
    """Stores tables as plain Parquet directories that any tool can read. Assumes one writer per table at a time.

    The schema file is written last and acts as a completion marker: a directory without one is
    incomplete and is never read. It also preserves the columns of an empty table.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str) -> Warehouse:
        """Return the default warehouse for a job with no explicit output directory.

        Its root is `<spark.tillhouse.outputDir>/<job_name>`, so a rerun finds the existing tables.
        If that is unset, each run gets a temporary directory that is deleted when the application exits.
        """
        output_dir = spark.conf.get(OUTPUT_DIR_CONF, None)
        return cls(
            spark,
            (
                f"{output_dir}/{job_name}"
                if output_dir
                else make_temp_path(spark, job_name)
            ),
        )

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        return self.note(table, "schema") is not None

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents. Call again after modifying the table."""
        schema_json = self.note(table, "schema")
        if schema_json is None:
            raise MissingTableError(f"No finished table at {self.path(table)}")
        return self._scan(table, StructType.fromJson(schema_json))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: PartitionBy | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table and its metadata, and return a scan of the written data."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table), partitionBy=partition_by)
        self._finish(table, df.schema, metadata)
        return self._scan(table, df.schema)

    def create_if_missing(
        self, table: str, schema: StructType, **metadata: Any
    ) -> None:
        if not self.has(table):
            self._finish(table, schema, metadata)

    def append_new(
        self, table: str, df: DataFrame, key: str, partition_by: str | None = None
    ) -> None:
        """Append rows whose `key` is not yet in the table. `df` must be materialized and unique on `key`.

        This is idempotent, even after an interrupted write. A key always belongs to the same
        partition, so only the partitions present in `df` are checked for existing keys.
        """
        if self.has(table):
            existing_df = self.read(table)
            if partition_by:
                existing_df = existing_df.filter(
                    build_partition_filter(
                        partition_by, collect_partition_values(df, partition_by)
                    )
                )
            df = df.join(existing_df.select(key), key, "anti").select(*df.columns)
        self.create_if_missing(table, df.schema)
        writer = (
            rebalance_by_partition(df, partition_by) if partition_by else df
        ).write.mode("append")
        # Use a random attempt id; with a shared one, the committer would also publish a crashed write's files.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.path(table), partitionBy=partition_by)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: PartitionBy,
        emptied: Collection = (),
    ) -> None:
        """Overwrite the partitions present in `df`, truncate those in `emptied`, and leave the rest unchanged."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table), partitionBy=partition_by)
        partition_columns = _levels(partition_by)
        for partition in emptied:
            partition_dir = "/".join(
                f"{name}={value}"
                for name, value in zip(
                    partition_columns, _levels(partition), strict=True
                )
            )
            df.drop(*partition_columns).limit(0).write.mode("overwrite").parquet(
                f"{self.path(table)}/{partition_dir}"
            )

    def note(self, table: str, name: str) -> Any:
        """Read a small JSON metadata file from the table's directory, or return None. Overwriting the table deletes it."""
        return read_json(self.spark, f"{self.path(table)}/_{name}.json")

    def write_note(self, table: str, name: str, content: Any) -> None:
        write_json(self.spark, f"{self.path(table)}/_{name}.json", content)

    def _finish(self, table: str, schema: StructType, metadata: dict[str, Any]) -> None:
        for name, content in {**metadata, "schema": schema.jsonValue()}.items():
            self.write_note(table, name, content)

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.path(table), schema).select(*schema.names)


def rebalance_by_partition(df: DataFrame, partition_by: PartitionBy) -> DataFrame:
    """Cluster rows by the partition columns before writing, so that tasks do not all write to every partition.

    Unlike a repartition, a rebalance splits a large partition across several tasks.
    """
    return df.hint("rebalance", *_levels(partition_by))


def rebalance_if_scattered(df: DataFrame, partition_by: str) -> DataFrame:
    """Apply `rebalance_by_partition` to a scan, unless it is already clustered enough that few files would be saved."""
    task_partitions_df = df.select(
        spark_partition_id().alias("_task"), partition_by
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions_df.agg(
        count("*"), countDistinct("_task"), countDistinct(partition_by)
    ).first()
    return (
        df
        if num_files <= 2 * (num_tasks + num_partitions)
        else rebalance_by_partition(df, partition_by)
    )


def collect_partition_values(df: DataFrame, partition_by: PartitionBy) -> list:
    """Collect the distinct partition values of `df` to the driver: one per partition, regardless of row count."""
    partition_rows = df.select(*_levels(partition_by)).distinct().collect()
    return [
        row[0] if isinstance(partition_by, str) else tuple(row)
        for row in partition_rows
    ]


def build_partition_filter(partition_by: PartitionBy, partitions: Collection) -> Column:
    """Build a predicate that prunes a scan to the given partitions. Multi-column partition values must be integers."""
    if isinstance(partition_by, str):
        return col(partition_by).isin(list(partitions))
    return concat_ws("/", *partition_by).isin(
        ["/".join(map(str, partition)) for partition in partitions]
    )


def _levels(value: Any) -> tuple:
    return tuple(value) if isinstance(value, (list, tuple)) else (value,)
