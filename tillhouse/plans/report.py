"""Build results, returned to the caller and persisted for downstream readers of the warehouse."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.checks import RESULT_SCHEMA
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.storage import Warehouse
from tillhouse.warehouse.verdict import CHECK_RESULTS_TABLE, BuildFailedError

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

OUTCOME_SCHEMA = "table_name string, status string, row_count bigint, failed_checks bigint, total_sales double"


@dataclass(frozen=True)
class CheckResult:
    column: str
    name: str
    failures: int


@dataclass(frozen=True)
class TableOutcome:
    """A table's metrics and check results after a build. Only the name is set for a skipped table."""

    table: str
    row_count: int | None = None
    total_sales: float | None = None
    checks: tuple[CheckResult, ...] = ()

    @property
    def failed_checks(self) -> int | None:
        return (
            None
            if self.row_count is None
            else sum(check.failures > 0 for check in self.checks)
        )

    @property
    def status(self) -> str:
        if self.row_count is None:
            return SKIPPED
        return FAILED if self.failed_checks else PASSED


@dataclass(frozen=True)
class BuildReport:
    """Per-table outcomes of a build. Pass `build_id` to a new build to resume this one."""

    build_id: str
    outcomes: tuple[TableOutcome, ...]

    @property
    def passed(self) -> bool:
        return all(outcome.status == PASSED for outcome in self.outcomes)

    @property
    def problems(self) -> list[str]:
        failure_messages = [
            f"{outcome.table}.{check.column} fails {check.name} {check.failures} times"
            for outcome in self.outcomes
            for check in outcome.checks
            if check.failures
        ]
        return failure_messages + [
            f"{o.table} was skipped" for o in self.outcomes if o.status == SKIPPED
        ]

    def raise_on_failure(self) -> None:
        if not self.passed:
            raise BuildFailedError("; ".join(self.problems))

    def tables(self, spark: SparkSession) -> DataFrame:
        rows = [
            (o.table, o.status, o.row_count, o.failed_checks, o.total_sales)
            for o in self.outcomes
        ]
        return create_literal_df(spark, rows, OUTCOME_SCHEMA)

    def checks(self, spark: SparkSession) -> DataFrame:
        rows = [
            (o.table, *astuple(check), not check.failures)
            for o in self.outcomes
            for check in o.checks
        ]
        return create_literal_df(spark, rows, RESULT_SCHEMA)


def record_start(warehouse: Warehouse, build_id: str) -> None:
    build_status = {"build_id": build_id, "problems": ["the build has not finished"]}
    warehouse.write_note(CHECK_RESULTS_TABLE, "verdict", build_status)


def record_end(warehouse: Warehouse, report: BuildReport) -> None:
    """Persist the results of all executed checks and the final build status."""
    warehouse.replace(
        CHECK_RESULTS_TABLE,
        report.checks(warehouse.spark).coalesce(1),
        verdict={"build_id": report.build_id, "problems": report.problems},
    )
