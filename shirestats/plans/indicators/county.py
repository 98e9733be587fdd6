"""Single-indicator jobs for all listed counties.

Changes use a row-based lag within each county, so a missing year lengthens the comparison period.
"""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import named_columns
from shirestats.operators.changes import lag_rows
from shirestats.plans.indicators import county_rows, definitions
from shirestats.plans.indicators.definitions import with_county_indicators
from shirestats.plans.shared.geography import filter_listed_counties
from shirestats.settings import DEFAULT_SETTINGS, DEFAULT_POPULATION_SETTINGS, Settings
from shirestats.sources.inputs import Inputs


def county_gdp_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each county's GDP level and annual growth, without scaling or inflation adjustment."""
    inputs = Inputs(spark, data_dir)
    county_df = inputs["counties"].join(county_rows.read_gdp(inputs, settings), "fips")
    return with_county_indicators(county_df, [definitions.COUNTY_GDP])


def county_education_attainment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each county's share of adults with high school or higher, and its annual change."""
    inputs = Inputs(spark, data_dir)
    county_df = filter_listed_counties(
        county_rows.read_education(inputs, settings), inputs
    )
    rates_df = with_county_indicators(county_df, [definitions.COUNTY_EDUCATION])
    return rates_df.where(is_in_or_after_year("date", settings.publish_from))


def county_household_income(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each county's median household income and its annual change."""
    county_df = county_rows.read_income(Inputs(spark, data_dir), settings)
    incomes_df = with_county_indicators(county_df, [definitions.COUNTY_INCOME])
    return incomes_df.where(is_in_or_after_year("date", settings.publish_from))


def county_poverty_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each county's residents in poverty, and its annual change."""
    county_df = county_rows.read_poverty(Inputs(spark, data_dir), settings)
    rates_df = with_county_indicators(county_df, [definitions.COUNTY_POVERTY])
    return rates_df.where(is_in_or_after_year("date", settings.publish_from))


def county_unemployment_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the unemployed share of each county's labour force, and its annual change."""
    county_df = county_rows.read_unemployment(Inputs(spark, data_dir), settings)
    rates_df = with_county_indicators(county_df, [definitions.COUNTY_UNEMPLOYMENT])
    return rates_df.where(is_in_or_after_year("date", settings.publish_from))


def county_employment_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each county's five-year employment change and annual net change in jobs."""
    inputs = Inputs(spark, data_dir)
    county_df = filter_listed_counties(county_rows.employment(inputs, settings), inputs)
    net_change_expr = (
        f"annual_avg_emplvl - {lag_rows('annual_avg_emplvl', 1, ['fips'])}"
    )
    changes_df = with_county_indicators(county_df, [definitions.COUNTY_EMPLOYMENT])
    return changes_df.select("*", *named_columns(emp_chg=net_change_expr))


def county_population_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_POPULATION_SETTINGS
) -> DataFrame:
    """Return the population and its ten-year change for each county that has an abbreviation."""
    county_df = county_rows.population(Inputs(spark, data_dir), settings)
    changes_df = with_county_indicators(county_df, [definitions.COUNTY_POPULATION])
    return changes_df.where(is_in_or_after_year("date", settings.publish_from))
