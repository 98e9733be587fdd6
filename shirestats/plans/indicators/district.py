"""Single-indicator jobs for all districts.

``n_counties`` is the number of member counties that have a row for the date. A null value in any
of those rows makes the district value null; counties without a row are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year
from shirestats.plans.indicators import county_rows, definitions
from shirestats.plans.indicators.definitions import (
    Indicator,
    aggregate_district_indicators,
)
from shirestats.plans.shared.geography import in_districts
from shirestats.settings import DEFAULT_SETTINGS, DEFAULT_POPULATION_SETTINGS, Settings
from shirestats.sources.inputs import Inputs


def district_gdp_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum county GDP by district and compute its annual growth."""
    inputs = Inputs(spark, data_dir)
    return _aggregate_to_districts(
        county_rows.read_gdp(inputs, settings), inputs, definitions.DISTRICT_GDP
    )


def district_education_attainment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each district's pooled share of adults with high school or higher, and its annual change."""
    inputs = Inputs(spark, data_dir)
    county_df = county_rows.read_education(inputs, settings)
    rates_df = _aggregate_to_districts(
        county_df, inputs, definitions.DISTRICT_EDUCATION
    )
    return rates_df.where(is_in_or_after_year("date", settings.publish_from))


def district_household_income(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each district's unweighted mean of county median incomes, and its annual change."""
    inputs = Inputs(spark, data_dir)
    incomes_df = _aggregate_to_districts(
        county_rows.read_income(inputs, settings), inputs, definitions.DISTRICT_INCOME
    )
    return incomes_df.where(is_in_or_after_year("date", settings.publish_from))


def district_poverty_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each district's pooled poverty rate and its annual change."""
    inputs = Inputs(spark, data_dir)
    rates_df = _aggregate_to_districts(
        county_rows.read_poverty(inputs, settings), inputs, definitions.DISTRICT_POVERTY
    )
    return rates_df.where(is_in_or_after_year("date", settings.publish_from))


def district_unemployment_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each district's pooled unemployment rate and its annual change."""
    inputs = Inputs(spark, data_dir)
    county_df = county_rows.read_unemployment(inputs, settings)
    rates_df = _aggregate_to_districts(
        county_df, inputs, definitions.DISTRICT_UNEMPLOYMENT
    )
    return rates_df.where(is_in_or_after_year("date", settings.publish_from))


def district_employment_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum county employment by district and compute its five-year change."""
    inputs = Inputs(spark, data_dir)
    county_df = county_rows.employment(inputs, settings)
    return _aggregate_to_districts(county_df, inputs, definitions.DISTRICT_EMPLOYMENT)


def district_population_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_POPULATION_SETTINGS
) -> DataFrame:
    """Sum county population by district and compute its ten-year change."""
    inputs = Inputs(spark, data_dir)
    county_df = county_rows.population(inputs, settings)
    changes_df = _aggregate_to_districts(
        county_df, inputs, definitions.DISTRICT_POPULATION
    )
    return changes_df.where(is_in_or_after_year("date", settings.publish_from))


def _aggregate_to_districts(
    county_df: DataFrame, inputs: Inputs, indicator: Indicator
) -> DataFrame:
    return aggregate_district_indicators(in_districts(county_df, inputs), [indicator])
