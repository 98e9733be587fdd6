"""The three dashboard marts and the jobs that refresh, extend and combine them."""

from shirestats.plans.marts.blanks import district_blank_causes
from shirestats.plans.marts.corrections import apply_district_corrections
from shirestats.plans.marts.county import county_mart
from shirestats.plans.marts.district import district_mart
from shirestats.plans.marts.extracts import county_benchmarks, county_latest_scorecard
from shirestats.plans.marts.from_archives import refresh_marts_from_archives
from shirestats.plans.marts.from_responses import (
    county_mart_from_responses,
    national_mart_from_responses,
    state_mart_from_responses,
)
from shirestats.plans.marts.lineage import county_indicator_lineage
from shirestats.plans.marts.national import national_mart
from shirestats.plans.marts.refresh import (
    county_mart_add_year,
    refresh_all_marts,
    refresh_marts_with_downloads,
)
from shirestats.plans.marts.releases import dashboard_releases, release_differences
from shirestats.plans.marts.revisions import county_mart_apply_revisions
from shirestats.plans.marts.state import state_mart

__all__ = [
    "apply_district_corrections",
    "county_benchmarks",
    "county_indicator_lineage",
    "county_latest_scorecard",
    "county_mart",
    "county_mart_add_year",
    "county_mart_apply_revisions",
    "county_mart_from_responses",
    "dashboard_releases",
    "district_blank_causes",
    "district_mart",
    "national_mart",
    "national_mart_from_responses",
    "refresh_all_marts",
    "refresh_marts_from_archives",
    "refresh_marts_with_downloads",
    "release_differences",
    "state_mart",
    "state_mart_from_responses",
]
