"""Ingestion of raw downloads into tables: request manifests, response triage, parsing and upserts."""

from shirestats.plans.loading.feeds import (
    read_abbreviation_table,
    read_county_list,
    read_employment_files,
    read_national_accounts,
    read_regional_accounts,
    read_series_responses,
    read_survey_responses,
)
from shirestats.plans.loading.manifests import (
    employment_request_manifest,
    series_request_manifest,
)
from shirestats.plans.loading.requests import (
    employment_archive_requests,
    series_archive_requests,
)
from shirestats.plans.loading.store import load_new_responses
from shirestats.plans.loading.triage import response_triage
from shirestats.plans.loading.upserts import (
    upsert_accounts_responses,
    upsert_employment_files,
    upsert_series_responses,
    upsert_survey_responses,
)

__all__ = [
    "employment_archive_requests",
    "employment_request_manifest",
    "load_new_responses",
    "read_abbreviation_table",
    "read_county_list",
    "read_employment_files",
    "read_national_accounts",
    "read_regional_accounts",
    "read_series_responses",
    "read_survey_responses",
    "response_triage",
    "series_archive_requests",
    "series_request_manifest",
    "upsert_accounts_responses",
    "upsert_employment_files",
    "upsert_series_responses",
    "upsert_survey_responses",
]
