"""Build all twelve tables. Each layer is written, read back and validated before the next starts."""

from __future__ import annotations

import logging
import uuid
from dataclasses import astuple, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.columns import union_all
from tillhouse.functions.money import total
from tillhouse.ingest.deliveries import (
    REJECTED_TABLE,
    read_csv_lines,
    split_accepted_rejected,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.plans.report import (
    FAILED,
    BuildReport,
    CheckResult,
    TableOutcome,
    record_end,
    record_start,
)
from tillhouse.quality.checks import run_checks, fails_any, reasons
from tillhouse.quality.rules import QUARANTINE_CHECKS, get_checks_for_tables
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.layers import FACT, LAYERS, MART, Layer, Tables
from tillhouse.warehouse.staging import STAGING_TABLE, Staging
from tillhouse.warehouse.verdict import record_build_progress

QUARANTINE_TABLE = "quarantine"
AMOUNT_COLUMNS = ("sales", "total_sales", "monetary")

log = logging.getLogger(__name__)


def build(
    staging: Staging,
    warehouse: Warehouse,
    *,
    gated: bool = True,
    through: Layer = MART,
    build_id: str | None = None,
) -> BuildReport:
    """Build the warehouse from staged lines, overwriting existing tables.

    A table that fails a check is still written, along with the rest of its layer. If `gated` is
    true, the build then stops and downstream layers keep their previous versions. The build also
    stops after the `through` layer. To resume an interrupted build and skip its completed layers,
    pass its `build_id` with the same input.
    """
    build_id = build_id or uuid.uuid4().hex
    log.info("Build %s starts in %s", build_id, warehouse.root)
    record_start(warehouse, build_id)
    record_build_progress(warehouse, staging.source, has_whole_star=False)

    tables = {STAGING_TABLE: staging.lines()}
    outcomes = {
        table: TableOutcome(table) for layer in LAYERS for table in layer.tables
    }
    resuming = True
    for layer in LAYERS:
        layer_outcomes = (
            _load_outcomes(warehouse, layer, build_id) if resuming else None
        )
        if layer_outcomes:
            tables |= {table: warehouse.read(table) for table in layer.tables}
        else:
            resuming = False
            tables |= layer.write(warehouse, tables)
            layer_outcomes = inspect_layer(layer, tables)
            _save_outcomes(warehouse, layer_outcomes, build_id)
        if layer == FACT:
            record_build_progress(warehouse, staging.source, has_whole_star=True)
        outcomes |= {outcome.table: outcome for outcome in layer_outcomes}
        log.info(
            "Layer %s: %s",
            layer.name,
            {outcome.table: outcome.status for outcome in layer_outcomes},
        )
        if layer == through or (
            gated and any(outcome.status == FAILED for outcome in layer_outcomes)
        ):
            break

    report = BuildReport(build_id, tuple(outcomes.values()))
    record_end(warehouse, report)
    return report


def build_with_quarantine(
    staging: Staging, warehouse: Warehouse, **options: object
) -> BuildReport:
    """Quarantine invalid lines with their failure reasons, and run `build` on the valid lines."""
    with scratch_scope(warehouse.spark):
        staged = staging.for_rereading()
        is_invalid = fails_any(QUARANTINE_CHECKS)

        def quarantine() -> TableOutcome:
            invalid_lines = staged.filter(is_invalid).withColumn(
                "reasons", reasons(QUARANTINE_CHECKS)
            )
            return measure(
                {QUARANTINE_TABLE: warehouse.replace(QUARANTINE_TABLE, invalid_lines)}
            )[0]

        valid_staging = Staging(staged.filter(~is_invalid))
        jobs = {
            "build": lambda: build(valid_staging, warehouse, **options),
            "quarantine": quarantine,
        }
        report, quarantine_outcome = run_concurrently(warehouse.spark, jobs).values()
    return replace(report, outcomes=(*report.outcomes, quarantine_outcome))


def build_from_csv(
    source: str,
    warehouse: Warehouse,
    *,
    quarantine: bool = False,
    line_break: str | None = None,
    **options: object,
) -> BuildReport:
    """Run `build` on the CSV files under `source`. Malformed records are stored separately and fail no checks."""
    with scratch_scope(warehouse.spark):
        accepted, rejected = split_accepted_rejected(
            read_csv_lines(warehouse.spark, source, line_break)
        )
        build_fn = build_with_quarantine if quarantine else build
        jobs = {
            "build": lambda: build_fn(
                replace(Staging.of(accepted), source=source), warehouse, **options
            ),
            "rejected": partial(warehouse.replace, REJECTED_TABLE, rejected),
        }
        return run_concurrently(warehouse.spark, jobs)["build"]


def recheck(warehouse: Warehouse, build_id: str) -> BuildReport:
    """Rerun all quality checks on the stored tables without writing anything."""
    tables = {
        table: warehouse.read(table) for layer in LAYERS for table in layer.tables
    }
    results = run_concurrently(
        warehouse.spark,
        {layer.name: partial(inspect_layer, layer, tables) for layer in LAYERS},
    )
    return BuildReport(build_id, tuple(chain.from_iterable(results.values())))


def inspect_layer(layer: Layer, tables: Tables) -> list[TableOutcome]:
    """Compute metrics and run checks on a layer's stored tables, collecting one row per table and per check."""
    jobs = {
        "sizes": lambda: measure({table: tables[table] for table in layer.tables}),
        "checks": lambda: sorted(
            run_checks(tables, get_checks_for_tables(layer.tables)).collect()
        ),
    }
    outcomes, check_rows = run_concurrently(
        tables[STAGING_TABLE].sparkSession, jobs
    ).values()

    def get_check_results(table: str) -> tuple[CheckResult, ...]:
        table_checks = [row for row in check_rows if row.table_name == table]
        return tuple(
            CheckResult(row.column_name, row.check_name, row.failures)
            for row in table_checks
        )

    return [
        replace(outcome, checks=get_check_results(outcome.table))
        for outcome in outcomes
    ]


def measure(tables: Tables) -> list[TableOutcome]:
    def select_amounts(table: str, df: DataFrame) -> DataFrame:
        amount = next(
            (col(name) for name in AMOUNT_COLUMNS if name in df.columns), lit(None)
        )
        return df.select(
            lit(table).alias("table"), amount.cast("double").alias("sales")
        )

    all_amounts = union_all(select_amounts(table, df) for table, df in tables.items())
    metrics = {
        row[0]: row[1:]
        for row in all_amounts.groupBy("table").agg(count("*"), total()).collect()
    }
    return [TableOutcome(table, *metrics.get(table, (0, None))) for table in tables]


def _save_outcomes(
    warehouse: Warehouse, outcomes: list[TableOutcome], build_id: str
) -> None:
    for outcome in outcomes:
        warehouse.write_note(
            outcome.table, "build", {"build_id": build_id, "outcome": astuple(outcome)}
        )


def _load_outcomes(
    warehouse: Warehouse, layer: Layer, build_id: str
) -> list[TableOutcome] | None:
    """Load a layer's saved outcomes, or return None unless this build wrote and checked all its tables."""
    outcomes = []
    for table in layer.tables:
        metadata = warehouse.note(table, "build")
        if metadata is None or metadata["build_id"] != build_id:
            return None
        *fields, checks = metadata["outcome"]
        outcomes.append(
            TableOutcome(*fields, tuple(CheckResult(*check) for check in checks))
        )
    return outcomes
