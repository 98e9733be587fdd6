"""Streaming jobs that incrementally update stored tables from the load logs."""

from shirestats.streaming.dashboards import stream_dashboard_tables
from shirestats.streaming.employment import stream_district_employment
from shirestats.streaming.gdp import stream_gdp_responses
from shirestats.streaming.series import (
    stream_annual_averages,
    stream_county_unemployment,
    stream_current_observations,
)

__all__ = [
    "stream_annual_averages",
    "stream_county_unemployment",
    "stream_current_observations",
    "stream_dashboard_tables",
    "stream_district_employment",
    "stream_gdp_responses",
]
