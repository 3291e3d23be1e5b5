"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import find_run_offsets, iter_bounded_slices
from tillhouse.sources.files import write_bytes
from tillhouse.sources.scratch import make_temp_path

Columns = Mapping[str, Any]

# Text processing uses tens of bytes of memory per input byte and is fastest when that fits in the CPU cache.
TEXT_SLICE_BYTES = 1 << 18
# Fallback for sessions that set no limit. With Spark's default, batches would use most of a worker's memory.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = "4m"

_shipped_app_ids: set[str] = set()


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_cols_ddl: str
) -> StructType:
    """Build a schema from the `passthrough_cols` of `df`, followed by the columns declared in `added_cols_ddl`."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_cols_ddl),
        ]
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield mappings of `schema` column names to values."""
    spark = df.sparkSession
    spark.conf.set(
        BATCH_BYTES_CONF, spark.conf.get(BATCH_BYTES_CONF, DEFAULT_BATCH_BYTES)
    )
    _ship_library(spark)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [to_array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    text_col: str = "text",
    slice_bytes: int = TEXT_SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices with at most `slice_bytes` of text. A longer text gets its own slice."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
            yield from (
                func(batch[row_slice])
                for row_slice in iter_bounded_slices(sizes, slice_bytes)
            )

    return map_batches(
        df.withColumn(text_col, df[text_col].cast("string")), process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing it the rows and the group offsets.

    Keys must be non-null integers, and the caller must ensure that group sizes are bounded.
    Unlike `applyInArrow`, this has no per-group overhead, so it scales to billions of small groups.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            complete_offsets = find_group_offsets(buffer)[:-1]
            if len(complete_offsets) > 1:
                yield func(buffer[: complete_offsets[-1]], complete_offsets)
                buffer = buffer[complete_offsets[-1] :]
        if buffer is not None:
            yield func(buffer, find_group_offsets(buffer))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library's modules to all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    root = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.write(module, module.relative_to(root.parent))
    path = f"{make_temp_path(spark, 'library')}.zip"
    sc.addPyFile(write_bytes(spark, path, buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)
