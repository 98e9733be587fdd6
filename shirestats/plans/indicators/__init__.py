"""The seven headline indicators, each with a county-level and a district-level job."""

from shirestats.plans.indicators.county import (
    county_education_attainment,
    county_employment_change,
    county_gdp_growth,
    county_household_income,
    county_population_change,
    county_poverty_rate,
    county_unemployment_rate,
)
from shirestats.plans.indicators.district import (
    district_education_attainment,
    district_employment_change,
    district_gdp_growth,
    district_household_income,
    district_population_change,
    district_poverty_rate,
    district_unemployment_rate,
)

__all__ = [
    "county_education_attainment",
    "county_employment_change",
    "county_gdp_growth",
    "county_household_income",
    "county_population_change",
    "county_poverty_rate",
    "county_unemployment_rate",
    "district_education_attainment",
    "district_employment_change",
    "district_gdp_growth",
    "district_household_income",
    "district_population_change",
    "district_poverty_rate",
    "district_unemployment_rate",
]
