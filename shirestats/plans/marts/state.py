"""The state mart, built from published state-level values rather than aggregated from counties."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import named_columns, is_in
from shirestats.operators.changes import (
    FIVE_YEAR_LAG,
    TEN_YEAR_LAG,
    Change,
    with_changes,
)
from shirestats.operators.panels import (
    annual_means,
    union_by_name,
    unpivot_to_facts,
    pivot_to_panel,
)
from shirestats.operators.sizes import narrowed_to_list
from shirestats.plans.marts.mart import Mart
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import get_state_areas
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import STATE_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs
from shirestats.storage.publishing import Publication

STATE_PUBLICATION = Publication(
    name="state_mart",
    key=("state_abbr", "date"),
    columns={
        "state_abbr": "string",
        "date": "date",
        "geo": "string",
        "median_household_income": "double",
        "unemployment_rate": "double",
        "poverty_rate": "double",
        "high_school_graduation_rate": "double",
        "population_change_10_yr": "double",
        "st_hhi_chg": "double",
        "st_ur_chg": "double",
        "st_pov_chg": "double",
        "st_hsg_chg": "double",
        "avg_employment": "bigint",
        "employment_change_5_yr": "double",
        "gdp_in_thousands": "double",
        "gdp_growth": "double",
    },
    labels={
        "state_abbr": "State",
        "geo": "Geo",
        "median_household_income": "Median Household Income",
        "unemployment_rate": "Unemployment Rate",
        "poverty_rate": "Poverty Rate",
        "high_school_graduation_rate": "High School Graduation Rate",
        "population_change_10_yr": "10-yr Population Change",
        "avg_employment": "Avg Employment",
        "employment_change_5_yr": "5-yr Employment Change",
        "gdp_in_thousands": "GDP in thousands",
        "gdp_growth": "GDP Growth",
    },
)
STATE_MART_INPUTS = (
    "states",
    "series_observations",
    "area_employment",
    "regional_accounts",
)

_HAS_ANY_SERIES = " OR ".join(f"has_{measure}" for measure in STATE_SERIES_TEMPLATES)
_CHANGES = (
    Change("population_change_10_yr", "population", TEN_YEAR_LAG, only="has_series"),
    Change("st_hhi_chg", "household_income", only="has_series"),
    Change("st_ur_chg", "unemployment_rate", only="has_series"),
    Change("st_pov_chg", "poverty_rate", only="has_series"),
    Change("st_hsg_chg", "high_school_rate", only="has_series"),
    Change(
        "employment_change_5_yr",
        "avg_employment",
        FIVE_YEAR_LAG,
        only="has_annual_avg_emplvl",
    ),
    Change("gdp_growth", "gdp", only="has_gdp"),
)


def state_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish the state mart, and return the published rows."""
    return STATE_MART_SPEC.run(Inputs(spark, data_dir), output_dir, settings)


def build_state_mart(
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    area_facts: DataFrame | None = None,
) -> DataFrame:
    """Build one row per state and published year present in any source.

    Each change lags over the years present in its own source; the five series count as one source.
    If ``area_facts`` is given (e.g. the stored county facts), employment and GDP are read from it
    instead of their load logs.
    """
    inputs = _exclude_county_fetches(inputs)
    observations = measures.read_state_series(
        inputs, dict.fromkeys(STATE_SERIES_TEMPLATES, settings.history_from)
    )
    series = annual_means(observations, ["state_abbr", "measure"], "date", "amount")
    employment_and_gdp = _read_employment_and_gdp_facts(inputs, settings, area_facts)
    facts = union_by_name(
        [
            series.selectExpr("state_abbr", "date", "measure", "mean AS amount"),
            employment_and_gdp.join(get_state_areas(inputs), "fips").drop("fips"),
        ]
    )
    panel = pivot_to_panel(
        facts, "state_abbr", [*STATE_SERIES_TEMPLATES, "annual_avg_emplvl", "gdp"]
    )
    levels = panel.join(inputs["states"], "state_abbr").select(
        "*",
        *named_columns(
            geo="state_name",
            median_household_income="household_income",
            high_school_graduation_rate="high_school_rate",
            avg_employment="CAST(annual_avg_emplvl AS BIGINT)",
            gdp_in_thousands="gdp",
            has_series=_HAS_ANY_SERIES,
        ),
    )
    mart_df = with_changes(levels, ["state_abbr"], _CHANGES)
    return mart_df.where(is_in_or_after_year("date", settings.publish_from)).selectExpr(
        *STATE_PUBLICATION.columns
    )


STATE_MART_SPEC = Mart(STATE_PUBLICATION, build_state_mart, STATE_MART_INPUTS)


def _read_employment_and_gdp_facts(
    inputs: Inputs, settings: Settings, area_facts: DataFrame | None
) -> DataFrame:
    """Read facts from employment and GDP, the two sources that key states by ``fips``."""
    if area_facts is not None:
        filtered_facts = area_facts.where(
            is_in("measure", ["annual_avg_emplvl", "gdp"])
        )
        return narrowed_to_list(
            filtered_facts, get_state_areas(inputs).select("fips"), inputs["states"]
        )
    employment = measures.total_employment(inputs, settings.employment_years)
    gdp = measures.area_gdp(inputs, settings.gdp_years)
    return union_by_name(
        [
            unpivot_to_facts(employment, "fips", ["annual_avg_emplvl"]),
            unpivot_to_facts(gdp, "fips", ["gdp"]),
        ]
    )


def _exclude_county_fetches(inputs: Inputs) -> Inputs:
    """Filter county rows out of the employment and GDP logs at scan time."""
    states = inputs["states"]
    for table, area_column in {
        "area_employment": "area_fips",
        "regional_accounts": "geo_fips",
    }.items():
        state_codes = states.selectExpr(f"state_fips AS {area_column}")
        filter_to_states = partial(narrowed_to_list, wanted=state_codes, source=states)
        inputs = inputs.deriving(table, filter_to_states, "states")
    return inputs
