"""Long-format sources pivoted to one column per year or variable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns, is_in
from shirestats.operators.figures import latest_value
from shirestats.operators.panels import union_with_tag
from shirestats.plans.shared.measures import EDUCATION_TOTALS, schooling
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import EDUCATION_VARIABLES
from shirestats.sources.inputs import Inputs


def accounts_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot regional and national accounts by year, with one row per line of each area or table.

    Values are unscaled; ``unit_mult`` is taken from the row's latest year.
    """
    inputs = Inputs(spark, data_dir)
    years = settings.gdp_years
    datasets = {
        "regional": _pivot_by_year(
            inputs["regional_accounts"], "geo_fips", "line_code", years
        ),
        "national": _pivot_by_year(
            inputs["national_accounts"], "table_code", "line_number", years
        ),
    }
    return union_with_tag(datasets, "dataset").select(
        "dataset", *datasets["regional"].columns
    )


def survey_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return education estimates per place and year, with one column per variable plus both totals."""
    return schooling(Inputs(spark, data_dir), settings.survey_years).selectExpr(
        "fips AS geoid", "date", *sorted(EDUCATION_VARIABLES), *EDUCATION_TOTALS
    )


def _pivot_by_year(
    df: DataFrame, subject_column: str, line_column: str, years: Sequence[int]
) -> DataFrame:
    year_filters = {year: f"time_period = '{year}'" for year in years}
    value_exprs = {
        f"y{year}": latest_value("data_value", where=year_filters[year])
        for year in years
    }
    unit_cases = " ".join(
        f"WHEN max({year_filters[year]}) THEN {latest_value('unit_mult', where=year_filters[year])}"
        for year in reversed(years)
    )
    return (
        df.where(is_in("time_period", map(str, years)))
        .groupBy(*named_columns(subject=subject_column, line=line_column))
        .agg(*named_columns(unit_mult=f"CASE {unit_cases} END", **value_exprs))
    )
