import pytest

from shirestats.jobs import JOBS
from tests.folders import write_tables

# These jobs compute statistics, iterate or stream before returning, so empty input could break them.
EAGER_JOBS = [
    "apply_district_corrections",
    "county_gdp_nowcast",
    "county_gdp_sorted_export",
    "county_income_ranks",
    "county_mart_apply_revisions",
    "county_mart_from_responses",
    "county_peer_groups",
    "dashboard_releases",
    "employment_archive_requests",
    "fill_suppressed_employment",
    "indicator_correlations",
    "load_new_responses",
    "refresh_all_marts",
    "refresh_marts_from_archives",
    "release_differences",
    "response_triage",
    "series_archive_requests",
    "series_revision_history",
    "stream_dashboard_tables",
    "stream_district_employment",
    "upsert_employment_files",
]


@pytest.mark.parametrize("name", EAGER_JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
