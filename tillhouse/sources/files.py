"""Read and write small sidecar files on any file system that Spark is configured for."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a file and return its fully qualified URI, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file. Return None if it is missing or malformed, e.g. after an interrupted write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        )
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
