"""Command-line interface to build, update, check or compare a warehouse, print its dashboard, or run a job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillhouse.catalogue import discover_jobs
from tillhouse.incremental.star import ReferentialIntegrityError
from tillhouse.plans.build import build, build_from_csv, build_with_quarantine, recheck
from tillhouse.plans.diff import OutputPathConflictError, compare_warehouses
from tillhouse.plans.refresh import refresh
from tillhouse.plans.report import BuildReport
from tillhouse.reports.dashboard import dashboard
from tillhouse.reports.selection import InvalidSelectionError, Selection
from tillhouse.session import create_session
from tillhouse.sources.storage import MissingTableError, Warehouse
from tillhouse.sources.tables import read_order_changes
from tillhouse.warehouse.staging import stage_export
from tillhouse.warehouse.verdict import BuildFailedError

SHOWN_ROWS = 100
REFUSALS = (
    BuildFailedError,
    ReferentialIntegrityError,
    InvalidSelectionError,
    MissingTableError,
    OutputPathConflictError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid data or an invalid request."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except REFUSALS as error:
        return _report_error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _report_error(
            f"There is no input at {error.getMessageParameters()['path']}."
        )
    return 0


def _report_error(message: str) -> int:
    print(f"tillhouse: {message}", file=sys.stderr)
    return 1


def _build(options: argparse.Namespace) -> None:
    """Build all twelve tables and run their checks."""
    spark = create_session()
    warehouse = Warehouse(spark, options.warehouse)
    build_kwargs = {"gated": not options.no_gate, "build_id": options.build_id}
    if options.csv:
        report = build_from_csv(
            options.csv, warehouse, quarantine=options.quarantine, **build_kwargs
        )
    else:
        build_fn = build_with_quarantine if options.quarantine else build
        report = build_fn(stage_export(spark, options.data), warehouse, **build_kwargs)
    _report_check_results(report, warehouse)


def _load(options: argparse.Namespace) -> None:
    """Load a data directory's change feed into staging and the star schema, rebuild the marts, and check each layer."""
    warehouse = Warehouse(create_session(), options.warehouse)
    changes_df = read_order_changes(warehouse.spark, options.data)
    _report_check_results(
        refresh(warehouse, changes_df, quarantine=options.quarantine), warehouse
    )


def _check(options: argparse.Namespace) -> None:
    """Run all checks on a warehouse's tables without changing anything."""
    warehouse = Warehouse(create_session(), options.warehouse)
    _report_check_results(recheck(warehouse, "check"), warehouse)


def _diff(options: argparse.Namespace) -> None:
    """Compare two warehouses and count added, removed, changed and renumbered rows."""
    spark = create_session()
    _show(
        compare_warehouses(
            *(
                Warehouse(spark, path)
                for path in (options.warehouse, options.rebuilt, options.output)
            )
        )
    )


def _report(options: argparse.Namespace) -> None:
    """Print the dashboard for a successfully built warehouse. No filters are applied by default."""
    filters = {
        field.name: value
        for field in fields(Selection)
        if (value := getattr(options, field.name))
    }
    for title, panel_df in dashboard(
        Warehouse(create_session(), options.warehouse), **filters
    ).items():
        print(title)
        _show(panel_df)


def _run(options: argparse.Namespace) -> None:
    """Run one job on a data directory."""
    result_df = discover_jobs()[options.job](create_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _report_check_results(report: BuildReport, warehouse: Warehouse) -> None:
    _show(report.tables(warehouse.spark))
    report.raise_on_failure()


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, requires_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if requires_warehouse:
            subparser.add_argument(
                "warehouse", help="the folder of the warehouse's tables"
            )
        return subparser

    build_parser = add_command("build", _build)
    source_group = build_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", metavar="PATH", help="a CSV export, or a folder of them"
    )
    source_group.add_argument(
        "--data", metavar="FOLDER", help="a data folder that holds order_lines.parquet"
    )
    build_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside lines that would fail a check",
    )
    build_parser.add_argument(
        "--no-gate", action="store_true", help="build on past a failed check"
    )
    build_parser.add_argument(
        "--build-id", help="name the build; a stopped build of that name is continued"
    )

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--data",
        metavar="FOLDER",
        required=True,
        help="a folder that holds order_changes.parquet",
    )
    load_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside changes that would fail a check",
    )

    add_command("check", _check)

    diff_parser = add_command("diff", _diff)
    diff_parser.add_argument(
        "rebuilt", help="the folder of the warehouse that would replace it"
    )
    diff_parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="where to list the rows that differ",
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "--start", dest="start_date", type=date.fromisoformat, help="first order date"
    )
    report_parser.add_argument(
        "--end", dest="end_date", type=date.fromisoformat, help="last order date"
    )
    report_parser.add_argument("--regions", nargs="+")
    report_parser.add_argument("--categories", nargs="+")

    run_parser = add_command("run", _run, requires_warehouse=False)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument(
        "--data", metavar="FOLDER", required=True, help="the data folder"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )

    add_command("jobs", _list_jobs, requires_warehouse=False)
    return parser
