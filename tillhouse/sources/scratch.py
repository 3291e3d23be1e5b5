"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A result that is read more than once, or that must be stable across reads, is written out as
Parquet. This truncates its lineage, tolerates executor loss, and gives the optimizer accurate
size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import resolve_hadoop_path

# Adaptive query execution would coalesce the shuffle of a table this small into one partition anyway.
SINGLE_PARTITION_MAX_BYTES = 2 << 20

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that is cleaned up when the application exits."""
    return _make_unique_path(_get_application_dir(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a scan of the result.

    The files are deleted when the enclosing `scratch_scope` exits or, without one, when the application does.
    """
    spark = rows.sparkSession
    path = _make_unique_path(
        _current_scope.get() or _get_application_dir(spark), "table"
    )
    rows.write.parquet(path)
    return read_parquet(spark, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, coalescing very small inputs to one partition so that Spark plans no shuffles."""
    df = spark.read.schema(schema).parquet(path)
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    )
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        df.coalesce(1)
        if coalesce_enabled and size_bytes <= SINGLE_PARTITION_MAX_BYTES
        else df
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within this context on exit.

    Use for work that persists its results elsewhere before then, such as a build or a micro-batch.
    """
    scope_dir = make_temp_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def _make_unique_path(parent_dir: str, prefix: str) -> str:
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def _get_application_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is created on first use and deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        application_dir = _make_unique_path(checkpoint_dir, "tillhouse")
        fs, hadoop_path = resolve_hadoop_path(spark, application_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[cache_key] = application_dir
    return _application_dirs[cache_key]
