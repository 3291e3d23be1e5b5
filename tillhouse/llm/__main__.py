"""Run one corpus job: `python -m tillhouse.llm JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.catalogue import get_module_jobs
from tillhouse.llm import queries
from tillhouse.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_module_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        epilog="\n".join(
            f"{name:24}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the names below"
    )
    parser.add_argument(
        "--data", metavar="FOLDER", required=True, help="the data folder"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="a new folder for the result, as Parquet",
    )
    args = parser.parse_args(argv)
    jobs[args.job](create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
