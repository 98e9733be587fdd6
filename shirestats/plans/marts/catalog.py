"""Registry of the three dashboard marts, for jobs that process them generically."""

from shirestats.functions.expressions import literal
from shirestats.plans.marts.county import COUNTY_MART_SPEC
from shirestats.plans.marts.national import NATIONAL_MART_SPEC
from shirestats.plans.marts.state import STATE_MART_SPEC

MARTS = {
    "county": COUNTY_MART_SPEC,
    "state": STATE_MART_SPEC,
    "national": NATIONAL_MART_SPEC,
}
MART_INPUTS = sorted({table for mart in MARTS.values() for table in mart.tables})

# SQL expressions for a row's state and area identifier, by geographic level.
_NATION_LITERAL = literal("US")
STATE_EXPR_BY_LEVEL = dict.fromkeys(["county", "district", "state"], "state_abbr") | {
    "national": _NATION_LITERAL
}
AREA_EXPR_BY_LEVEL = {
    "county": "fips",
    "district": "district",
    "state": "state_abbr",
    "national": _NATION_LITERAL,
}

# Column name of each headline indicator, by geographic level.
HEADLINE_COLUMNS = {
    "county": {
        "gdp_growth": "county_gdp_growth",
        "education": "co_hsg",
        "income": "household_income",
        "poverty": "co_percent_in_pov",
        "unemployment": "co_unemployment_rate",
        "employment_change": "county_emp_5_yr_rounded",
        "population_change": "county_pop_change_10_yr_rounded",
    },
    "district": {
        "gdp_growth": "add_gdp_chg",
        "education": "add_hsg",
        "income": "add_hhi",
        "poverty": "add_percent_in_pov",
        "unemployment": "add_ur",
        "employment_change": "add_emp_chg_5_yr",
        "population_change": "add_pop_change_10_yr_rounded",
    },
    "state": {
        "gdp_growth": "gdp_growth",
        "education": "high_school_graduation_rate",
        "income": "median_household_income",
        "poverty": "poverty_rate",
        "unemployment": "unemployment_rate",
        "employment_change": "employment_change_5_yr",
        "population_change": "population_change_10_yr",
    },
    "national": {
        "gdp_growth": "us_gdp_growth",
        "education": "us_hsg",
        "income": "us_median_household_income",
        "poverty": "us_poverty_rate",
        "unemployment": "us_unemployment_rate",
        "employment_change": "us_employment_change_5_yr",
        "population_change": "us_population_change_10_yr",
    },
}
GDP_LEVEL_COLUMNS = {
    "county": "county_gdp_level",
    "state": "gdp_in_thousands",
    "national": "us_gdp_in_thousands",
}
