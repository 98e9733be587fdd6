"""Dashboard views that reshape the county, state and national marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.operators.joins import salted_join
from shirestats.operators.panels import union_by_name
from shirestats.plans.marts.amendments import apply_overrides
from shirestats.plans.marts.catalog import (
    AREA_EXPR_BY_LEVEL,
    HEADLINE_COLUMNS,
    MART_INPUTS,
    MARTS,
    STATE_EXPR_BY_LEVEL,
)
from shirestats.plans.marts.county import build_county_panel, with_county_metrics
from shirestats.plans.shared.geography import filter_listed_counties
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir

_VALUE_COLUMNS = {
    "county": "county_value",
    "district": "district_value",
    "state": "state_value",
    "national": "nation_value",
}


def read_published_indicators(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the seven published indicators for every county, district, state and the nation."""
    dfs_by_level = {
        name: mart.publication.read(spark, output_dir) for name, mart in MARTS.items()
    }
    dfs_by_level["district"] = dfs_by_level["county"].where("district IS NOT NULL")
    for level, indicators in HEADLINE_COLUMNS.items():
        geo_columns = named_columns(
            geo_level=f"'{level}'",
            state_abbr=STATE_EXPR_BY_LEVEL[level],
            geo_id=AREA_EXPR_BY_LEVEL[level],
        )
        dfs_by_level[level] = dfs_by_level[level].select(
            *geo_columns, "date", *named_columns(**indicators)
        )
    dfs_by_level["district"] = dfs_by_level["district"].dropDuplicates(
        ["state_abbr", "geo_id", "date"]
    )
    return union_by_name(dfs_by_level.values())


def county_benchmarks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each county's seven indicators alongside the district, state and national values.

    Marts already published to the same output directory are reused if they are up to date.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    inputs = apply_overrides(Inputs(spark, data_dir), MART_INPUTS, output_dir)
    dfs_by_level = {
        name: mart.current_rows(inputs, output_dir, settings)
        for name, mart in MARTS.items()
    }
    benchmarks = combine_geo_levels(
        dfs_by_level["county"], dfs_by_level["state"], dfs_by_level["national"]
    )
    return Table(spark, f"{output_dir}/county_benchmarks").overwrite(benchmarks)


def combine_geo_levels(
    county_df: DataFrame, state_df: DataFrame, national_df: DataFrame
) -> DataFrame:
    """Join the three marts (built or published) and unpivot to one row per county, date and indicator.

    The national mart has one row per calendar year, so it is always safe to broadcast.
    """
    with_states = salted_join(
        county_df, state_df, ["state_abbr", "date"], spread_by=["fips"]
    )
    indicator_structs = rows_of(
        {
            "indicator": literal(name),
            **{
                column: HEADLINE_COLUMNS[level][name]
                for level, column in _VALUE_COLUMNS.items()
            },
        }
        for name in HEADLINE_COLUMNS["county"]
    )
    return with_states.join(F.broadcast(national_df), "date", "left").selectExpr(
        "fips", "date", f"inline({indicator_structs})"
    )


def county_latest_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each county's latest non-null value and direction of change for the seven indicators.

    The sources end in different years, so no single county mart row contains all the latest values.
    """
    inputs = Inputs(spark, data_dir)
    metrics = with_county_metrics(
        filter_listed_counties(build_county_panel(inputs, settings), inputs), settings
    )
    columns = HEADLINE_COLUMNS["county"].values()
    indicator_structs = rows_of(
        {"indicator": literal(column), "latest_value": column} for column in columns
    )
    recency_window = "OVER (PARTITION BY fips, indicator ORDER BY date DESC)"
    direction = """CASE WHEN latest_value > previous_value THEN 'up'
                        WHEN latest_value < previous_value THEN 'down'
                        WHEN latest_value = previous_value THEN 'flat' END"""
    return (
        metrics.where(is_in_or_after_year("date", settings.publish_from))
        .selectExpr("fips", "date", f"inline({indicator_structs})")
        .where("latest_value IS NOT NULL")
        .selectExpr(
            "fips",
            "indicator",
            "date AS latest_date",
            "latest_value",
            f"lead(date) {recency_window} AS previous_date",
            f"lead(latest_value) {recency_window} AS previous_value",
            f"row_number() {recency_window} AS recency",
        )
        .where("recency = 1")
        .drop("recency")
        .select("*", *named_columns(direction=direction))
    )
