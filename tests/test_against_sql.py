"""Parity tests: every job with reference SQL must return exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.conftest import LARGE_DATA_CONF
from tillhouse.catalogue import discover_jobs

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_reference_sql(job)]
# Covers the twelve warehouse tables (individually and in a validated build) and the dashboard.
CORE_JOBS = [
    job
    for job in JOBS_WITH_SQL
    if job.__module__.split(".")[1] in ("warehouse", "reports")
]


@pytest.fixture(scope="class")
def check(request, spark):
    """Yield a function that asserts a job matches its reference SQL.

    Small jobs spend most of their time waiting, so all selected jobs run concurrently.
    """
    data_dir = request.getfixturevalue(request.cls.folder)
    session = spark.newSession()
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)

    def assert_parity(job):
        result_df = job(session, data_dir)
        columns, expected = (
            run_sql(get_reference_sql(job), data_dir)
            if get_reference_sql(job)
            else (result_df.columns, [])
        )
        assert result_df.columns == columns
        assert_same_rows(result_df, expected)

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {job: pool.submit(assert_parity, job) for job in jobs}
    yield lambda job: futures[job].result()
    pool.shutdown(cancel_futures=True)


class SqlParityBase:
    folder: str
    settings: dict[str, str] = {}

    @pytest.mark.parametrize("job", JOBS_WITH_SQL)
    def test_job(self, check, job):
        check(job)


class TestOnEdgeCaseData(SqlParityBase):
    folder = "awkward_dir"


class TestWithLargeDataQueryPlans(SqlParityBase):
    folder = "awkward_dir"
    settings = LARGE_DATA_CONF

    @pytest.mark.parametrize(
        "job",
        [
            job if job in CORE_JOBS else pytest.param(job, marks=pytest.mark.thorough)
            for job in JOBS_WITH_SQL
        ],
    )
    def test_job(self, check, job):
        check(job)


@pytest.mark.thorough
class TestOnRealisticData(SqlParityBase):
    folder = "medium_dir"


@pytest.mark.thorough
class TestOnEmptyInput(SqlParityBase):
    """Jobs without reference SQL must return no rows on empty input."""

    folder = "empty_dir"

    @pytest.mark.parametrize("job", discover_jobs().values())
    def test_job(self, check, job):
        check(job)
