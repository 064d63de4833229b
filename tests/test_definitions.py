"""Tests that each deterministic job matches its reference SQL definition."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

import shipgauge
from shipgauge.jobs import all_jobs
from tests.cluster import as_if_large
from tests.comparison import assert_same_rows, run_reference_sql
from tests.rows import at

JOBS = all_jobs()
SQL_DEFINITIONS = {
    path.stem for path in Path(shipgauge.__file__).parent.glob("*/sql/*.sql")
}
SQL_DEFINITION_BY_JOB = {name: name for name in JOBS if name in SQL_DEFINITIONS}
SQL_DEFINITION_BY_JOB["stream_weekly_activity"] = "repo_weekly_activity"
# These must match the as-of timestamps assumed by the reference SQL.
JOB_PARAMS = {
    "commit_feed": {"as_of": at("2025-03-01T06:00")},
    "time_to_close_curves": {"as_of": at("2025-04-01T06:00")},
    "weekly_open_backlog": {"as_of": at("2025-03-01")},
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def finished_jobs(request, spark) -> tuple[str, dict[str, Future]]:
    """Return the data directory and selected jobs' futures. Jobs run concurrently to save time."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    tests = (test for test in request.session.items if test.module is request.module)
    job_names = {test.callspec.params["name"] for test in tests}
    run_context = as_if_large(spark) if request.param == "awkward" else nullcontext()

    def run_job(name: str):
        return JOBS[name](spark, data_dir, **JOB_PARAMS.get(name, {})).toArrow()

    with run_context, ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_job, name) for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", SQL_DEFINITION_BY_JOB)
def test_job_matches_reference_sql(finished_jobs, name):
    data_dir, futures = finished_jobs
    assert_same_rows(
        futures[name].result(), run_reference_sql(data_dir, SQL_DEFINITION_BY_JOB[name])
    )
