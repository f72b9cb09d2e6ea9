"""Tests that each job matches its SQL definition, if it has one, and that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.definitions import get_definition_names
from larder.jobs import get_all_jobs
from tests.comparison import assert_matches_definition
from tests.settings import LARGE_DATA_CONFIG

JOBS = get_all_jobs()
JOBS_WITH_DEFINITIONS = sorted(JOBS.keys() & get_definition_names())
CASES = [
    (tables, name) for tables in ("sample", "awkward") for name in JOBS_WITH_DEFINITIONS
] + [("empty", name) for name in JOBS]
JOBS_EMPTY_ON_SAMPLE = {"search_food_index"}
REPORT_ROW_COUNTS = {
    "build_release_from_files": 1,
    "package_release": 5,
    "run_monthly_release": 14,
    "update_release_from_feed": 5,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, medium_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since one job on tiny tables leaves most cores idle."""
    edge_case_session = spark.newSession()
    for key, value in {
        **LARGE_DATA_CONFIG,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        edge_case_session.conf.set(key, value)
    setups = {
        "sample": (spark, small_dir),
        "awkward": (edge_case_session, awkward_dir),
        "empty": (spark.newSession(), empty_dir),
    }

    def check_job(tables: str, name: str) -> None:
        session, data_dir = setups[tables]
        if tables == "sample" and name in JOBS_EMPTY_ON_SAMPLE:
            data_dir = medium_dir
        result_df = JOBS[name](session, data_dir)
        if name in JOBS_WITH_DEFINITIONS:
            rows_compared = assert_matches_definition(result_df, name, data_dir)
            assert (
                rows_compared or tables != "sample"
            ), "both sides are empty, which proves nothing"
        else:
            assert result_df.count() == REPORT_ROW_COUNTS.get(name, 0)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(check_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_returns_expected_result(outcomes, tables, name):
    outcomes[tables, name].result()
