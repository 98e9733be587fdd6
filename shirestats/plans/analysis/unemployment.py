"""Geographic rollups and point-in-time snapshots of unemployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.arithmetic import percent
from shirestats.functions.expressions import literal, named_columns
from shirestats.operators.figures import latest_value, get_latest_fetch
from shirestats.operators.panels import pivot_to_panel
from shirestats.plans.shared.geography import (
    DISTRICT_KEYS,
    WILDCARD,
    build_county_series_ids,
    with_geography,
)
from shirestats.plans.shared.measures import (
    LABOUR_MEASURES,
    county_series,
    series_filter_expr,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs


def pooled_unemployment_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up county unemployment to district, state and national levels in one table.

    Unlike in the dashboard tables, a county missing either count is skipped rather than making
    the total null. Counties without a district are still included in state and national totals.
    """
    inputs = Inputs(spark, data_dir)
    facts_df = county_series(
        inputs, dict.fromkeys(LABOUR_MEASURES, settings.publish_from)
    )
    counties_df = (
        pivot_to_panel(facts_df, "fips", LABOUR_MEASURES)
        .where("num_unemployed IS NOT NULL AND clf IS NOT NULL")
        .transform(with_geography, inputs)
    )
    grouping_sets = [[*DISTRICT_KEYS, "date"], ["state_abbr", "date"], ["date"]]
    agg_cols = named_columns(
        geo_level="""CASE WHEN grouping(state_abbr) = 1 THEN 'all'
                          WHEN grouping(district) = 1 THEN 'state' ELSE 'district' END""",
        n_counties="count(1)",
        num_unemployed="sum(num_unemployed)",
        clf="sum(clf)",
    )
    return (
        counties_df.groupingSets(grouping_sets, *DISTRICT_KEYS, "date")
        .agg(*agg_cols)
        .where("geo_level <> 'district' OR district IS NOT NULL")
        .fillna(WILDCARD, DISTRICT_KEYS)
        .select("geo_level", *DISTRICT_KEYS, "date", "n_counties", *LABOUR_MEASURES)
        .select("*", *named_columns(pooled_rate=percent("num_unemployed", "clf")))
    )


def county_unemployment_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute county unemployment rates as of the end of each year in which data was fetched.

    This reproduces what the dashboard showed before later fetches revised it.
    """
    inputs = Inputs(spark, data_dir)
    observations_df = inputs["series_observations"].select(
        "*", *named_columns(fetch_year="year(fetched_at)")
    )
    # The array stays small: at most one element per calendar year, regardless of table size.
    fetch_years = (
        observations_df.select("fetch_year")
        .distinct()
        .agg(F.collect_list("fetch_year"))
        .scalar()
    )
    labour_df = observations_df.where(
        series_filter_expr(
            COUNTY_SERIES_TEMPLATES,
            dict.fromkeys(LABOUR_MEASURES, settings.publish_from),
        )
    )
    agg_exprs = {
        name: latest_value("obs_value", where=f"measure = {literal(name)}")
        for name in LABOUR_MEASURES
    }
    return (
        get_latest_fetch(
            labour_df, ["series_id", "obs_date", "fetch_year"], ["obs_value"]
        )
        .join(build_county_series_ids(inputs, LABOUR_MEASURES), "series_id")
        .withColumn("loading_years", fetch_years)
        .selectExpr("*", "explode(loading_years) AS as_of_year")
        .where("as_of_year >= fetch_year")
        .groupBy("as_of_year", "fips", *named_columns(date="obs_date"))
        .agg(*named_columns(**agg_exprs))
        .select(
            "*", *named_columns(co_unemployment_rate=percent("num_unemployed", "clf"))
        )
    )
