"""Least-squares projections. Each model is fitted in a single aggregation, without iteration."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_year_start
from shirestats.functions.expressions import named_columns
from shirestats.operators.changes import lag_years
from shirestats.operators.panels import union_by_name, unpivot_to_facts, pivot_to_panel
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import filter_listed_counties
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs

TREND_YEARS = 10
MIN_TREND_YEARS = 3


def county_gdp_nowcast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each county's GDP from its employment for the year after the last published one.

    Employment is released well before GDP. A single linear regression of log GDP growth on log
    employment growth is fitted across all counties through the last year. ``actual_gdp`` is
    included to evaluate the estimate once GDP is published, and is not used in the fit.
    """
    inputs = Inputs(spark, data_dir)
    next_year = settings.last_year + 1
    years = range(settings.gdp_from, next_year + 1)
    facts_df = union_by_name(
        [
            unpivot_to_facts(measures.area_gdp(inputs, years), "fips", ["gdp"]),
            unpivot_to_facts(
                measures.total_employment(inputs, years), "fips", ["annual_avg_emplvl"]
            ),
        ]
    )
    lag_cols = named_columns(
        prior_gdp=lag_years("gdp", 1, ["fips"], "year"),
        prior_jobs=lag_years("annual_avg_emplvl", 1, ["fips"], "year"),
    )
    growth_cols = named_columns(
        gdp_growth=_log_growth_expr("gdp", "prior_gdp"),
        job_growth=_log_growth_expr("annual_avg_emplvl", "prior_jobs"),
    )
    panel_df = (
        filter_listed_counties(
            pivot_to_panel(facts_df, "fips", ["gdp", "annual_avg_emplvl"]), inputs
        )
        .select("*", *named_columns(year="year(date)"))
        .select("*", *lag_cols)
        .select("*", *growth_cols)
        .where("prior_gdp > 0 AND job_growth IS NOT NULL")
    )
    regression_expr = """CASE WHEN min(job_growth) < max(job_growth) THEN named_struct(
        'intercept', regr_intercept(gdp_growth, job_growth),
        'slope', regr_slope(gdp_growth, job_growth)) END"""
    coefficients_df = panel_df.where(
        f"year < {next_year} AND gdp_growth IS NOT NULL"
    ).selectExpr(regression_expr)
    return (
        panel_df.where(f"year = {next_year}")
        .withColumn("line", coefficients_df.scalar())
        .selectExpr(
            "fips",
            f"prior_gdp AS gdp_{settings.last_year}",
            "line.intercept",
            "line.slope",
            "prior_gdp * exp(line.intercept + line.slope * job_growth) AS predicted_gdp",
            "gdp AS actual_gdp",
        )
    )


def county_population_projection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target_year: int = 2030,
) -> DataFrame:
    """Project each county's population from the exponential trend of its last ten years.

    A county needs at least three positive observations. A ``growth_factor`` of 1 means no growth.
    """
    first_year = settings.last_year - TREND_YEARS + 1
    # Centre years on the target year so that the intercept is the log of the projection.
    regression_args = f"ln(county_population), year(date) - {target_year}"
    agg_exprs = {
        "n_years": "count(1)",
        "growth_factor": f"exp(regr_slope({regression_args}))",
        f"projected_{target_year}": f"exp(regr_intercept({regression_args}))",
    }
    return (
        measures.read_county_populations(Inputs(spark, data_dir), first_year)
        .where(f"{is_year_start('date')} AND year(date) <= {settings.last_year}")
        .where("county_population > 0")
        .groupBy("fips")
        .agg(*named_columns(**agg_exprs))
        .where(f"n_years >= {MIN_TREND_YEARS}")
    )


def _log_growth_expr(value_col: str, prior_col: str) -> str:
    return f"CASE WHEN {value_col} > 0 AND {prior_col} > 0 THEN ln(try_divide({value_col}, {prior_col})) END"
