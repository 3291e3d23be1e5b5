"""Streaming jobs that keep the staging table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, count, nullif, sha2, trim

from tillhouse.incremental.lines import LineTable
from tillhouse.ingest.deliveries import REJECTED_TABLE, split_accepted_rejected
from tillhouse.sources.loads import KeyedTable, atomic_load
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.staging import (
    STAGING_TABLE,
    TRIMMED_COLUMNS,
    deduplicate_by_row_id,
    trim_names,
)


class StagingUpsert(StreamJob):
    """Merges the change feed into the staging table, which can be seeded with `LINES.start_from`."""

    LINES = LineTable(STAGING_TABLE, (*LINE_COLUMNS, "last_change_id"))

    def apply(self, batch: DataFrame) -> None:
        with atomic_load(self.warehouse) as load:
            self.LINES.merge(load, batch)

    def result(self) -> DataFrame:
        return self.LINES.read(self.warehouse)


class CsvStaging(StreamJob):
    """Stages lines from `stream_csv_lines`, producing the same result as staging all files in one batch.

    Deduplication by row id happens before names are trimmed. The raw value of each padded name is
    therefore stored too, so the row can be compared with duplicates that arrive in later batches.
    """

    TABLE = KeyedTable(STAGING_TABLE, keys=("row_id",), position="row_id")

    def apply(self, batch: DataFrame) -> None:
        accepted, rejected = split_accepted_rejected(batch)
        rejected = rejected.groupBy(*rejected.columns).agg(count("*").alias("copies"))
        record_id = sha2(concat_ws("\n", "file_name", "line_text"), 256)
        self.warehouse.append_new(
            REJECTED_TABLE, rejected.withColumn("record_id", record_id), "record_id"
        )
        with atomic_load(self.warehouse) as load:
            load.upsert(
                self.TABLE,
                _stage_lines(accepted),
                lambda candidates: _stage_lines(_restore_raw_lines(candidates)),
            )

    def result(self) -> DataFrame:
        return self.TABLE.read(self.warehouse).select(*LINE_COLUMNS)


def _stage_lines(lines: DataFrame) -> DataFrame:
    padded_name_exprs = {
        f"padded_{name}": nullif(name, trim(name)) for name in TRIMMED_COLUMNS
    }
    return trim_names(deduplicate_by_row_id(lines).withColumns(padded_name_exprs))


def _restore_raw_lines(staged: DataFrame) -> DataFrame:
    raw_name_exprs = {
        name: coalesce(f"padded_{name}", name) for name in TRIMMED_COLUMNS
    }
    return staged.withColumns(raw_name_exprs).select(*LINE_COLUMNS)
