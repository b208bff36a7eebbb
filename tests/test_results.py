"""Test each job against its reference SQL query, where one exists, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ladderworks.jobs import discover_jobs
from ladderworks.operators.skew import MIN_HOT_ROWS_CONF
from ladderworks.statements import has_statement
from tests.support import assert_matches_sql, settings

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(filter(has_statement, JOBS))


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Yield a future for each selected job's check. Jobs mostly wait on small inputs, so they run concurrently."""
    folder = request.getfixturevalue(request.cls.folder)

    def check_job(name: str) -> None:
        session = spark.newSession()
        with settings(session, request.cls.session_settings):
            result_df = JOBS[name](session, folder)
            if name in JOBS_WITH_SQL:
                assert_matches_sql(result_df, name, folder)
            else:
                assert result_df.collect() == []

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    thread_pool = ThreadPoolExecutor(4)
    yield {name: thread_pool.submit(check_job, name) for name in selected_jobs}
    thread_pool.shutdown(cancel_futures=True)


class TestSampleData:
    folder = "sample_dir"
    session_settings = {}

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardDataWithHotKeysSplit:
    folder = "awkward_dir"
    session_settings = {MIN_HOT_ROWS_CONF: "4"}

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables:
    folder = "empty_dir"
    session_settings = {}

    @pytest.mark.parametrize("name", sorted(JOBS))
    def test_result(self, outcomes, name):
        outcomes[name].result()


def test_job_sessions_use_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    )
