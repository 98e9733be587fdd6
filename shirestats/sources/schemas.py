"""Schemas of the input tables and key definitions of the five load logs."""

from dataclasses import dataclass

SCHEMAS = {
    "states": """
        state_abbr string, state_code string, state_fips string, state_name string,
        county_lo bigint, county_hi bigint""",
    "counties": "fips string, county_name string, state_abbr string",
    "county_abbreviations": "state_abbr string, county_name string, abbreviation string",
    "district_members": "entry_id bigint, state_abbr string, county_name string, district string",
    "series_observations": """
        series_id string, obs_date date, obs_value double, fetched_at timestamp_ntz""",
    "area_employment": """
        area_fips string, own_code int, industry_code string, data_year int,
        disclosure_code string, annual_avg_estabs bigint, annual_avg_emplvl bigint,
        annual_avg_wkly_wage bigint, fetched_at timestamp_ntz""",
    "survey_estimates": """
        geoid string, place_name string, data_year string, variable_code string,
        estimate double, moe double, fetched_at timestamp_ntz""",
    "regional_accounts": """
        geo_fips string, geo_name string, line_code string, time_period string,
        cl_unit string, unit_mult int, data_value double, fetched_at timestamp_ntz""",
    "national_accounts": """
        table_code string, line_number string, time_period string, metric_name string,
        unit_mult int, data_value double, fetched_at timestamp_ntz""",
    "source_catalog": "entry_code string, dataset string, entry_label string, frequency string",
    "saved_responses": """
        response_id bigint, feed string, request_path string, fetched_at timestamp_ntz,
        http_status int, payload string""",
}


@dataclass(frozen=True)
class LoadLog:
    """A log table with one row per fetch of a data point.

    A data point may be refetched, revised, withdrawn (null) or loaded twice.

    Attributes:
        table: the name of the input table.
        figure: the key columns that identify a data point.
        value: the name of the value column.
        period: a SQL expression for the data point's reporting period, as a string.
    """

    table: str
    figure: tuple[str, ...]
    value: str
    period: str


SERIES_LOG = LoadLog(
    "series_observations",
    ("series_id", "obs_date"),
    "obs_value",
    "string(year(obs_date))",
)
EMPLOYMENT_LOG = LoadLog(
    "area_employment",
    ("area_fips", "own_code", "industry_code", "data_year"),
    "annual_avg_emplvl",
    "string(data_year)",
)
EDUCATION_LOG = LoadLog(
    "survey_estimates", ("geoid", "data_year", "variable_code"), "estimate", "data_year"
)
REGIONAL_LOG = LoadLog(
    "regional_accounts",
    ("geo_fips", "line_code", "time_period"),
    "data_value",
    "time_period",
)
NATIONAL_LOG = LoadLog(
    "national_accounts",
    ("table_code", "line_number", "time_period"),
    "data_value",
    "time_period",
)
LOAD_LOGS = (SERIES_LOG, EMPLOYMENT_LOG, EDUCATION_LOG, REGIONAL_LOG, NATIONAL_LOG)
