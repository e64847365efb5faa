"""Check that jobs with exact results match their reference SQL and that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logtide.cli import ARCHIVE_JOBS
from logtide.plans import (
    ingest_sql,
    maintenance_sql,
    metrics_sql,
    reads_sql,
    reports_sql,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        metrics_sql,
        reads_sql,
        maintenance_sql,
        reports_sql,
        streams_sql,
    )
    for name, job in ARCHIVE_JOBS.items()
    if module.__name__ == f"{job.__module__}_sql" and hasattr(module, name.upper())
}

# These reports emit a row for every setting or hour, even when there is no traffic.
FIXED_ROW_COUNTS = {
    "lateness_profile": 7,
    "spike_floor_sweep": 72,
    "forecast_status_traffic": 840,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Jobs run concurrently because Spark overhead dominates on small inputs."""

    def run_job(name, archive_dir):
        return ARCHIVE_JOBS[name](spark.newSession(), archive_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["small_archive", "odd_archive"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(request, results, name, archive):
    result = results[name, archive].result()
    assert_matches_sql(result, request.getfixturevalue(archive), SQL_BY_JOB[name])
    assert (
        result.num_rows > 0 or archive != "odd_archive"
    ), "the odd rows should exercise every job"


@pytest.mark.parametrize("archive", ["empty_archive"])
@pytest.mark.parametrize("name", ARCHIVE_JOBS)
def test_job_handles_empty_tables(results, name, archive):
    assert results[name, archive].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
