"""The national mart, built from national-level source data rather than aggregated from states."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.arithmetic import safe_divide
from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import (
    code_to_label,
    literal,
    named_columns,
    is_in,
)
from shirestats.operators.changes import (
    FIVE_YEAR_LAG,
    TEN_YEAR_LAG,
    Change,
    with_changes,
)
from shirestats.operators.panels import (
    annual_means,
    complete_year_mean,
    union_by_name,
    unpivot_to_facts,
    pivot_to_panel,
)
from shirestats.plans.marts.mart import Mart
from shirestats.plans.shared import measures
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources import codes
from shirestats.sources.inputs import Inputs
from shirestats.storage.publishing import Publication

NATIONAL_PUBLICATION = Publication(
    name="national_mart",
    key=("date",),
    columns={
        "date": "date",
        "name": "string",
        "us_median_household_income": "double",
        "us_unemployment_rate": "double",
        "us_poverty_rate": "double",
        "us_population_change_10_yr": "double",
        "us_hhi_chg": "double",
        "us_ur_chg": "double",
        "us_pov_chg": "double",
        "total_hsg": "double",
        "total_18up_pop": "double",
        "us_hsg": "double",
        "us_employment_change_5_yr": "double",
        "us_gdp_in_thousands": "double",
        "us_gdp_growth": "double",
        "us_hsg_chg": "double",
    },
    labels={
        "name": "NAME",
        "us_median_household_income": "US Median Household Income",
        "us_unemployment_rate": "US Unemployment Rate",
        "us_poverty_rate": "US Poverty Rate",
        "us_population_change_10_yr": "US 10-yr Population Change",
        "us_employment_change_5_yr": "US 5-yr Employment % Change",
        "us_gdp_in_thousands": "US GDP in thousands",
        "us_gdp_growth": "US GDP Growth",
    },
)
NATIONAL_MART_INPUTS = (
    "series_observations",
    "survey_estimates",
    "area_employment",
    "national_accounts",
)

_NATION_NAME_EXPR = f"{literal(codes.NATION_NAME)} AS name"
_HAS_ANY_SERIES = " OR ".join(f"has_{measure}" for measure in codes.NATIONAL_SERIES_IDS)
_CHANGES = (
    Change("us_population_change_10_yr", "population", TEN_YEAR_LAG, only="has_series"),
    Change("us_hhi_chg", "household_income", only="has_series"),
    Change("us_ur_chg", "unemployment_rate", only="has_series"),
    Change("us_pov_chg", "poverty_rate", only="has_series"),
    Change(
        "us_employment_change_5_yr", "jobs", FIVE_YEAR_LAG, only="has_annual_avg_emplvl"
    ),
    Change("us_gdp_growth", "gdp", only="has_gdp"),
    Change("us_hsg_chg", "us_hsg"),
)


def national_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish the national mart, and return the published rows."""
    return NATIONAL_MART_SPEC.run(Inputs(spark, data_dir), output_dir, settings)


def build_national_mart(
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    area_facts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per published year that appears in any source.

    Unlike the county rate, the high-school share is not rounded. GDP is left in the source's
    unit, millions of dollars, although the dashboard's label says thousands. If ``area_facts``
    is given (e.g. the persisted county facts), education and employment are read from it.
    """
    inputs = inputs.where(
        survey_estimates=f"geoid = {literal(codes.NATION_GEOID)}",
        area_employment=f"area_fips = {literal(codes.NATION_AREA)}",
    )
    gdp_df = measures.read_national_gdp(inputs, settings.gdp_years)
    education_measures = list(measures.EDUCATION_TOTALS)
    facts = union_by_name(
        [
            _read_annual_series_facts(inputs, settings),
            _read_education_and_employment_facts(inputs, settings, area_facts),
            unpivot_to_facts(
                gdp_df.selectExpr(_NATION_NAME_EXPR, "*"), "name", ["gdp"]
            ),
        ]
    )
    panel = pivot_to_panel(
        facts,
        "name",
        [*codes.NATIONAL_SERIES_IDS, *education_measures, "annual_avg_emplvl", "gdp"],
    )
    metrics_df = panel.select(
        "*",
        *named_columns(
            us_median_household_income="household_income",
            us_unemployment_rate="unemployment_rate",
            us_poverty_rate="poverty_rate",
            us_hsg=f"{safe_divide('total_hsg', 'total_18up_pop')} * 100D",
            us_gdp_in_thousands="gdp",
            jobs="annual_avg_emplvl",
            has_series=_HAS_ANY_SERIES,
        ),
    )
    mart_df = with_changes(metrics_df, ["name"], _CHANGES)
    return mart_df.where(is_in_or_after_year("date", settings.publish_from)).selectExpr(
        *NATIONAL_PUBLICATION.columns
    )


NATIONAL_MART_SPEC = Mart(
    NATIONAL_PUBLICATION, build_national_mart, NATIONAL_MART_INPUTS
)


def _read_education_and_employment_facts(
    inputs: Inputs, settings: Settings, area_facts: DataFrame | None
) -> DataFrame:
    """Read national education and employment facts. Each source has its own national area code."""
    education_measures = list(measures.EDUCATION_TOTALS)
    if area_facts is not None:
        is_education = f"fips = {literal(codes.NATION_GEOID)} AND {is_in('measure', education_measures)}"
        is_employment = (
            f"fips = {literal(codes.NATION_AREA)} AND measure = 'annual_avg_emplvl'"
        )
        national_df = area_facts.where(f"({is_education}) OR ({is_employment})")
        return national_df.selectExpr(_NATION_NAME_EXPR, "date", "measure", "amount")
    education_df = measures.schooling(inputs, settings.survey_years)
    employment_df = measures.total_employment(inputs, settings.employment_years)
    return union_by_name(
        [
            unpivot_to_facts(
                education_df.selectExpr(_NATION_NAME_EXPR, "*"),
                "name",
                education_measures,
            ),
            unpivot_to_facts(
                employment_df.selectExpr(_NATION_NAME_EXPR, "*"),
                "name",
                ["annual_avg_emplvl"],
            ),
        ]
    )


def _read_annual_series_facts(inputs: Inputs, settings: Settings) -> DataFrame:
    """Aggregate the four series to annual facts. A monthly series is null for incomplete years."""
    measure_by_id = {
        series_id: measure for measure, series_id in codes.NATIONAL_SERIES_IDS.items()
    }
    predicate = f"{is_in('series_id', measure_by_id)} AND {is_in_or_after_year('obs_date', settings.history_from)}"
    observations = measures.read_latest_observations(inputs, predicate)
    monthly_ids = (
        codes.NATIONAL_SERIES_IDS[measure]
        for measure in codes.MONTHLY_NATIONAL_MEASURES
    )
    required_count_expr = f"IF({is_in('series_id', monthly_ids)}, {codes.VALUES_PER_YEAR[codes.MONTHLY]}, 1)"
    return annual_means(
        observations, ["series_id"], "obs_date", "obs_value"
    ).selectExpr(
        _NATION_NAME_EXPR,
        "date",
        f"{code_to_label('series_id', measure_by_id)} AS measure",
        f"{complete_year_mean(required_count_expr)} AS amount",
    )
