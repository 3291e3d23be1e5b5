"""SparkSession factory with default settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Performance tuning only; job results do not depend on these settings.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Dimension and intermediate tables are small but highly compressed, so split them across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A few years of data produce about a hundred monthly or daily partitions per table, which are
    # faster to list on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The jobs share much of their generated code. Compiling it only once requires a large enough
    # codegen cache and a class loader shared across sessions (each streaming query has its own session).
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession or return the existing one.

    `settings` override the spark-submit configuration, which in turn overrides `DEFAULTS`.
    """
    conf = SparkConf()
    for key, value in {"spark.app.name": "tillhouse", **DEFAULTS}.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
