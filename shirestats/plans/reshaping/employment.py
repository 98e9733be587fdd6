"""Range join and self-join jobs on the employment log."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.functions.text import parse_area_code
from shirestats.operators.joins import outer_join_on_shared_columns, range_join
from shirestats.plans.shared.measures import IS_TOTAL_EMPLOYMENT, total_employment
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs


def employment_code_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each state's county employment by FIPS code range instead of by the county list.

    State totals and non-numeric codes are excluded. ``is_listed`` is false for codes missing from
    the county list.
    """
    inputs = Inputs(spark, data_dir)
    employment = total_employment(inputs, settings.employment_years)
    counties = inputs["counties"].selectExpr("fips", "true AS is_listed")
    with_code = employment.join(counties, "fips", "left").select(
        "*", *named_columns(code=parse_area_code("fips"))
    )
    return range_join(
        with_code, inputs["states"], "code", "county_lo", "county_hi"
    ).selectExpr(
        "state_abbr",
        "fips AS area_fips",
        "year(date) AS data_year",
        "annual_avg_emplvl",
        "is_listed IS NOT NULL AS is_listed",
    )


def self_align_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the raw total-employment rows using null-safe equality.

    Unique rows are unchanged and k duplicates produce k * k rows, which shows the join fan-out
    of a panel whose repeated fetches have not been deduplicated.
    """
    employment_log = Inputs(spark, data_dir)["area_employment"].where(
        IS_TOTAL_EMPLOYMENT
    )
    panel = employment_log.select("area_fips", "data_year", "annual_avg_emplvl")
    return outer_join_on_shared_columns(panel, panel)
