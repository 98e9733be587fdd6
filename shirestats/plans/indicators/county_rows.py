"""County-level input DataFrames for the single-indicator jobs, including the base year."""

from pyspark.sql import DataFrame

from shirestats.functions.arithmetic import thousands_to_persons
from shirestats.functions.expressions import named_columns
from shirestats.operators.panels import pivot_to_panel
from shirestats.plans.shared import measures
from shirestats.settings import Settings
from shirestats.sources.inputs import Inputs


def read_gdp(inputs: Inputs, settings: Settings) -> DataFrame:
    gdp_df = measures.area_gdp(inputs, settings.gdp_years)
    return gdp_df.selectExpr("fips", "date", "gdp AS county_gdp_level")


def read_education(inputs: Inputs, settings: Settings) -> DataFrame:
    years = [year for year in settings.survey_years if year >= settings.base_year]
    return measures.schooling(inputs, years).select(
        "fips", "date", *measures.EDUCATION_TOTALS
    )


def read_income(inputs: Inputs, settings: Settings) -> DataFrame:
    return measures.read_county_incomes(inputs, settings.county_base_year).drop(
        "state_abbr"
    )


def read_poverty(inputs: Inputs, settings: Settings) -> DataFrame:
    panel_df = _build_series_panel(inputs, settings, ("ppl_pov", "population"))
    return panel_df.select(
        "fips",
        "date",
        "ppl_pov",
        *named_columns(county_population=thousands_to_persons("population"))
    )


def read_unemployment(inputs: Inputs, settings: Settings) -> DataFrame:
    return _build_series_panel(inputs, settings, measures.LABOUR_MEASURES).select(
        "fips", "date", *measures.LABOUR_MEASURES
    )


def employment(inputs: Inputs, settings: Settings) -> DataFrame:
    return measures.total_employment(inputs, settings.employment_years).drop(
        "fetched_at"
    )


def population(inputs: Inputs, settings: Settings) -> DataFrame:
    return measures.read_county_populations(inputs, settings.history_from)


def _build_series_panel(
    inputs: Inputs, settings: Settings, measure_names: tuple[str, ...]
) -> DataFrame:
    facts_df = measures.county_series(
        inputs, dict.fromkeys(measure_names, settings.county_base_year)
    )
    return pivot_to_panel(facts_df, "fips", measure_names)
