"""County GDP analysis: per capita GDP, real growth and contributions to district growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.arithmetic import safe_divide, thousands_to_persons
from shirestats.functions.expressions import named_columns
from shirestats.operators.changes import Change, with_changes, lag_years
from shirestats.operators.joins import salted_join
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import (
    DISTRICT_KEYS,
    in_districts,
    filter_listed_counties,
    get_state_areas,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import NATIONAL_REAL_GDP_TABLE
from shirestats.sources.inputs import Inputs


def county_gdp_per_capita(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each county's GDP per capita, in dollars and as an index (state = 100)."""
    inputs = Inputs(spark, data_dir)
    gdp_dollars_df = measures.area_gdp(inputs, settings.gdp_years).selectExpr(
        "fips", "date", "gdp * 1000D AS dollars"
    )
    state_populations_df = measures.read_state_series(
        inputs, {"population": settings.gdp_from}
    )
    state_per_capita_expr = safe_divide("dollars", thousands_to_persons("amount"))
    states_df = (
        gdp_dollars_df.join(get_state_areas(inputs), "fips")
        .join(state_populations_df, ["state_abbr", "date"])
        .select(
            "state_abbr",
            "date",
            *named_columns(state_gdp_per_capita=state_per_capita_expr),
        )
    )
    counties_df = (
        gdp_dollars_df.join(inputs["counties"], "fips")
        .join(
            measures.read_county_populations(inputs, settings.gdp_from),
            ["fips", "date"],
            "left",
        )
        .select(
            "*",
            *named_columns(gdp_per_capita=safe_divide("dollars", "county_population")),
        )
    )
    return salted_join(
        counties_df, states_df, ["state_abbr", "date"], spread_by=["fips"]
    ).select(
        "fips",
        "date",
        "county_population",
        "gdp_per_capita",
        "state_gdp_per_capita",
        *named_columns(
            index_to_state=safe_divide("100D * gdp_per_capita", "state_gdp_per_capita")
        ),
    )


def county_real_gdp_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each county's nominal GDP growth and its real growth after national inflation.

    The dashboard reports nominal growth, so a shrinking economy can appear to grow.
    ``price_index`` is the GDP deflator: national nominal GDP as a percentage of real GDP.
    """
    inputs = Inputs(spark, data_dir)
    years = settings.gdp_years
    national_real_gdp_df = measures.read_national_gdp(
        inputs, years, NATIONAL_REAL_GDP_TABLE
    )
    annual_deflator_df = (
        measures.read_national_gdp(inputs, years)
        .join(national_real_gdp_df.withColumnRenamed("gdp", "fixed"), "date")
        .select("date", *named_columns(price_index=safe_divide("100D * gdp", "fixed")))
    )
    county_gdp_df = (
        filter_listed_counties(measures.area_gdp(inputs, years), inputs)
        .join(F.broadcast(annual_deflator_df), "date", "left")
        .select("fips", "date", "gdp", "price_index")
        .select("*", *named_columns(real_gdp=safe_divide("100D * gdp", "price_index")))
    )
    growth_specs = [
        Change("gdp_growth", of="gdp"),
        Change("real_gdp_growth", of="real_gdp"),
    ]
    return with_changes(county_gdp_df, ["fips"], growth_specs)


def district_growth_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each county's share of district GDP and its percentage-point contribution to growth.

    Only counties with a value in both years are included, so contributions sum exactly to the total.
    """
    inputs = Inputs(spark, data_dir)
    group_keys = [*DISTRICT_KEYS, "date"]
    counties_df = (
        measures.area_gdp(inputs, settings.gdp_years)
        .select(
            "*", *named_columns(prior_gdp=lag_years("gdp", 1, ["fips"], "year(date)"))
        )
        .where("gdp IS NOT NULL AND prior_gdp IS NOT NULL")
        .transform(in_districts, inputs)
    )
    totals_df = counties_df.groupBy(*group_keys).agg(
        *named_columns(total="sum(gdp)", prior_total="sum(prior_gdp)")
    )
    contribution_cols = named_columns(
        share_pct=safe_divide("100D * gdp", "total"),
        contribution_pts=safe_divide("100D * (gdp - prior_gdp)", "prior_total"),
    )
    joined_df = salted_join(counties_df, totals_df, group_keys, spread_by=["fips"])
    return joined_df.select("fips", *group_keys, "gdp", "prior_gdp", *contribution_cols)
