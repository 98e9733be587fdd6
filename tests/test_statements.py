"""Check each job's columns, types and rows against its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shirestats.jobs import JOBS
from shirestats.statements import get_job_sql
from tests.compare import assert_matches_sql
from tests.conftest import CLUSTER_LIKE_CONF

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield a future for each selected comparison, keyed by test node ID.

    Comparisons run concurrently because each one leaves most cores idle. The sample tables
    exercise Spark's broadcast plans and the edge-case tables exercise its shuffle plans.
    """
    shuffle_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        shuffle_session.conf.set(key, value)
    setups = {"sample": (spark, sample_dir), "awkward": (shuffle_session, awkward_dir)}

    def run_comparison(tables: str, name: str) -> None:
        session, data_dir = setups[tables]
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, get_job_sql(JOBS[name])
        )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node.nodeid].result()


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert JOBS.keys() - JOBS_WITH_SQL == {
        "approx_income_quantiles",
        "approx_reporting_areas",
        "county_consistency_audit",
        "county_mart_add_year",
        "county_mart_apply_revisions",
        "county_peer_groups",
        "district_blank_causes",
        "fill_suppressed_employment",
        "indicator_correlations",
        "refresh_marts_with_downloads",
        "seasonally_adjusted_series",
        "upsert_accounts_responses",
        "upsert_survey_responses",
    }
