"""Analysis jobs beyond the dashboard tables: ranks, shares, distributions and industries."""

from shirestats.plans.analysis.correlations import indicator_correlations
from shirestats.plans.analysis.education import attainment_margins
from shirestats.plans.analysis.income import (
    approx_income_quantiles,
    county_income_ranks,
    district_income_spread,
)
from shirestats.plans.analysis.industries import (
    approx_reporting_areas,
    county_location_quotients,
    district_partial_totals,
    district_shift_share,
    district_top_industries,
    industry_employment_change,
)
from shirestats.plans.analysis.output import (
    county_gdp_per_capita,
    county_real_gdp_growth,
    district_growth_contributions,
)
from shirestats.plans.analysis.unemployment import (
    county_unemployment_as_of,
    pooled_unemployment_hierarchy,
)

__all__ = [
    "approx_income_quantiles",
    "approx_reporting_areas",
    "attainment_margins",
    "county_gdp_per_capita",
    "county_income_ranks",
    "county_location_quotients",
    "county_real_gdp_growth",
    "county_unemployment_as_of",
    "district_growth_contributions",
    "district_income_spread",
    "district_partial_totals",
    "district_shift_share",
    "district_top_industries",
    "indicator_correlations",
    "industry_employment_change",
    "pooled_unemployment_hierarchy",
]
