"""Tests that every job with an equivalent SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from opstally.jobs import get_all_jobs, get_equivalent_sql
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql, session_settings

JOBS_WITH_SQL = [job for job in get_all_jobs().values() if get_equivalent_sql(job)]
JOBS_WITHOUT_SQL = [
    job for job in get_all_jobs().values() if not get_equivalent_sql(job)
]
SETTINGS_BY_DATA = {"sample_dir": {}, "awkward_dir": LARGE_DATA_CONFIG, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA)
def finished_runs(spark, request):
    """Return the data directory and a completed future for each selected job.

    The jobs are small, so running them concurrently is faster.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if "finished_runs" in item.fixturenames
    )
    with session_settings(spark, SETTINGS_BY_DATA[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in selected_jobs
        }
    return data_dir, futures


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_result_matches_sql(finished_runs, job):
    data_dir, futures = finished_runs
    assert_matches_sql(job, futures[job].result(), data_dir)
