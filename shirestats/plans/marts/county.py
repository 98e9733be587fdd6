"""County mart: seven indicators per county and year, with the matching district metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.arithmetic import strict_sum, thousands_to_persons
from shirestats.functions.dates import is_in_or_after_year
from shirestats.operators.joins import salted_join, used_salts_bitmask
from shirestats.operators.panels import pivot_prepartitioned, pivot_to_panel
from shirestats.plans.indicators import definitions
from shirestats.plans.indicators.definitions import (
    with_county_indicators,
    aggregate_district_indicators,
)
from shirestats.plans.marts.facts import county_facts, store_county_facts
from shirestats.plans.marts.mart import Mart
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import DISTRICT_KEYS, with_geography
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs
from shirestats.storage.publishing import Publication

COUNTY_PUBLICATION = Publication(
    name="county_mart",
    key=("fips", "date"),
    labels={
        "county_name": "Name",
        "district": "ADD",
        "fips": "FIPS",
        "state_abbr": "State",
    },
    columns={
        "date": "date",
        "county_name": "string",
        "district": "string",
        "fips": "string",
        "state_abbr": "string",
        "household_income": "double",
        "num_unemployed": "double",
        "clf": "double",
        "ppl_pov": "double",
        "county_population": "bigint",
        "county_pop_change_10_yr_rounded": "double",
        "county_pop_lag_10yr": "bigint",
        "add_pop": "bigint",
        "add_pop_change_10_yr_rounded": "double",
        "total_hsg": "double",
        "total_18up_pop": "double",
        "county_emp_5_yr_rounded": "double",
        "annual_avg_emplvl": "bigint",
        "county_emp_lag_5yr": "bigint",
        "add_emp_lvl": "bigint",
        "add_emp_chg_5_yr": "double",
        "county_gdp_level": "double",
        "county_gdp_growth": "double",
        "county_gdp_lag": "double",
        "co_unemployment_rate": "double",
        "co_percent_in_pov": "double",
        "co_hsg": "double",
        "co_hhi_chg": "double",
        "co_ur_chg": "double",
        "co_pov_chg": "double",
        "co_hsg_chg": "double",
        "add_hhi": "double",
        "add_ur": "double",
        "add_percent_in_pov": "double",
        "add_total_hsg": "double",
        "add_total_18up": "double",
        "add_hsg": "double",
        "add_gdp_level": "double",
        "add_hhi_chg": "double",
        "add_ur_chg": "double",
        "add_pov_chg": "double",
        "add_hsg_chg": "double",
        "add_gdp_chg": "double",
    },
)
COUNTY_MART_INPUTS = (
    "counties",
    "county_abbreviations",
    "district_members",
    "series_observations",
    "survey_estimates",
    "area_employment",
    "regional_accounts",
)
MEASURES = (
    *COUNTY_SERIES_TEMPLATES,
    *measures.EDUCATION_TOTALS,
    "annual_avg_emplvl",
    "gdp",
)


def county_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish the county mart, and return the published rows."""
    return COUNTY_MART_SPEC.run(Inputs(spark, data_dir), output_dir, settings)


def build_county_mart(
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Build one row per listed county and published date present in any source.

    County and district metrics reuse the same shuffle of the panel, so each log's values are
    scanned once. Passing stored ``facts`` skips both the scan and the shuffle. District metrics
    are null for counties without a district.
    """
    panel = with_geography(build_county_panel(inputs, settings, facts), inputs)
    is_published = is_in_or_after_year("date", settings.publish_from)
    county_metrics = with_county_metrics(panel, settings).where(is_published)
    district_metrics = compute_district_metrics(
        panel.where("district IS NOT NULL"), settings
    ).where(is_published)
    joined = salted_join(
        county_metrics,
        district_metrics,
        [*DISTRICT_KEYS, "date"],
        spread_by=["fips"],
        used="salts",
    )
    return joined.selectExpr(*COUNTY_PUBLICATION.columns)


COUNTY_MART_SPEC = Mart(
    COUNTY_PUBLICATION, build_county_mart, COUNTY_MART_INPUTS, store_county_facts
)


def build_county_panel(
    inputs: Inputs, settings: Settings, facts: DataFrame | None = None
) -> DataFrame:
    """Pivot all four sources by ``fips`` and ``date``, including history and non-county areas."""
    if facts is None:
        return with_published_units(
            pivot_to_panel(county_facts(inputs, settings), "fips", MEASURES)
        )
    return with_published_units(pivot_prepartitioned(facts, "fips", MEASURES))


def with_published_units(panel: DataFrame) -> DataFrame:
    """Convert population, employment and GDP levels to the county mart's column names and units."""
    return panel.withColumns(
        {
            "county_population": F.expr(thousands_to_persons("population")),
            "annual_avg_emplvl": F.expr("CAST(annual_avg_emplvl AS BIGINT)"),
            "county_gdp_level": F.expr("gdp"),
        }
    )


def with_county_metrics(panel: DataFrame, settings: Settings) -> DataFrame:
    """Add county-level rates and changes to the output of :func:`build_county_panel`."""
    return with_county_indicators(panel, get_county_indicator_definitions(settings))


def get_county_indicator_definitions(settings: Settings) -> list[definitions.Indicator]:
    """Return the seven county indicators, each with the row filter used to compute its change.

    Population, employment and GDP lag over their own source's rows only: a year present only in
    another source neither counts towards the lag offset nor gets a base value.
    """
    since_base_year = is_in_or_after_year("date", settings.base_year)
    return [
        definitions.COUNTY_POPULATION.among("has_population"),
        definitions.COUNTY_EMPLOYMENT.among("has_annual_avg_emplvl"),
        definitions.COUNTY_GDP.among("has_gdp"),
        definitions.COUNTY_INCOME.among(since_base_year),
        definitions.COUNTY_UNEMPLOYMENT.among(since_base_year),
        definitions.COUNTY_POVERTY.among(since_base_year),
        definitions.COUNTY_EDUCATION.among(since_base_year),
    ]


def compute_district_metrics(member_panel: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate member counties' :func:`build_county_panel` rows to one row per district and date.

    A district total is null if any member with a row for that date is missing the measure.
    Population is the exception: it is summed over the members that have a population series.
    """
    return aggregate_district_indicators(
        member_panel, get_district_indicator_definitions(settings)
    )


def get_district_indicator_definitions(
    settings: Settings,
) -> list[definitions.Indicator]:
    """Return the seven district indicators, each with the row filter used to compute its change."""
    since_base_year = is_in_or_after_year("date", settings.base_year)
    population = replace(
        definitions.DISTRICT_POPULATION,
        levels={
            "add_pop": strict_sum("county_population", among="has_population"),
            "any_population": "max(has_population)",
            "salts": used_salts_bitmask(["fips"]),
        },
    )
    return [
        population.among("any_population"),
        definitions.DISTRICT_EMPLOYMENT,
        definitions.DISTRICT_GDP.among(since_base_year),
        definitions.DISTRICT_INCOME.among(since_base_year),
        definitions.DISTRICT_UNEMPLOYMENT.among(since_base_year),
        definitions.DISTRICT_POVERTY.among(since_base_year),
        definitions.DISTRICT_EDUCATION.among(since_base_year),
    ]
