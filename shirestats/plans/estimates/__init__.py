"""Derived estimates that no source publishes: imputed values, projections and peer groups."""

from shirestats.plans.estimates.gaps import (
    fill_suppressed_employment,
    interpolate_series_gaps,
)
from shirestats.plans.estimates.peers import county_peer_groups
from shirestats.plans.estimates.seasons import seasonally_adjusted_series
from shirestats.plans.estimates.trends import (
    county_gdp_nowcast,
    county_population_projection,
)

__all__ = [
    "county_gdp_nowcast",
    "county_peer_groups",
    "county_population_projection",
    "fill_suppressed_employment",
    "interpolate_series_gaps",
    "seasonally_adjusted_series",
]
