"""Jobs that enrich, union, pivot, resample, search and export the source data."""

from shirestats.plans.reshaping.counties import (
    county_district_assignment,
    county_facts_long,
    county_gdp_sorted_export,
)
from shirestats.plans.reshaping.employment import (
    employment_code_range,
    self_align_employment,
)
from shirestats.plans.reshaping.names import (
    catalog_label_levels,
    catalog_search,
    split_place_names,
)
from shirestats.plans.reshaping.series import (
    annual_series_average,
    series_change_by_calendar,
    series_revision_history,
)
from shirestats.plans.reshaping.wide import accounts_wide, survey_wide

__all__ = [
    "accounts_wide",
    "annual_series_average",
    "catalog_label_levels",
    "catalog_search",
    "county_district_assignment",
    "county_facts_long",
    "county_gdp_sorted_export",
    "employment_code_range",
    "self_align_employment",
    "series_change_by_calendar",
    "series_revision_history",
    "split_place_names",
    "survey_wide",
]
